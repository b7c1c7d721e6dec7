"""Byte-level BPE against the library that defines the vocabulary, and back again."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from meterline.llm import byte_bpe, jobs
from meterline.llm.perfect_hash import PerfectHash

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_every_key_has_a_slot_of_its_own():
    for n in (0, 1, 2, 5, 3000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64))
        assert sorted(PerfectHash(keys).slots(keys)) == list(range(n))
    with pytest.raises(ValueError):
        PerfectHash(np.array([7, 7], np.uint64))


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library, texts):
    rng = random.Random(4)
    # Made-up strings of contractions, white space and characters of one to four bytes.
    odd = ["".join(rng.choice("abs'tdmrevlL 1²\n\t\r ''''  éǅ日😀　 .,!-_") for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    all_texts = [*texts.values(), *odd, "<|endoftext|>", "z" * 100_000, " " * 500, "\x00\x1c'", "it's", "'", "'s", "'Re"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(all_texts)], "doc_id long, text string, ids string").repartition(3)
    got = byte_bpe.decode(byte_bpe.encode(rows, ranks), ranks).collect()
    assert {r.doc_id: r.ids for r in got} == {i: library.encode_ordinary(t or "") for i, t in enumerate(all_texts)}
    assert {r.doc_id: bytes(r.content) for r in got} == {i: (t or "").encode() for i, t in enumerate(all_texts)}


def test_texts_of_one_chunk_do_not_run_together(ranks, library):
    # The first ends in white space, the second starts with what would join it.
    import pyarrow as pa

    from meterline.llm.text_arrays import text_chunks
    texts = ["a  ", "b", "it'", "s", "", "x '", "ve"]
    (_, chunk), = text_chunks([pa.RecordBatch.from_pydict({"text": texts})])
    flat, ends = byte_bpe.Encoder(byte_bpe.Vocabulary(ranks)).ids(chunk)
    assert [flat[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode_ordinary(t) for t in texts]


def test_no_documents_give_no_rows(no_documents, ranks):
    assert byte_bpe.decode(byte_bpe.encode(no_documents, ranks), ranks).count() == 0


def test_digests_of_the_given_documents(spark, odd, library):
    import hashlib
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.byte_encoded_documents(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(rows)
    for doc_id, text in rows:
        ids, data = library.encode_ordinary(text or ""), (text or "").encode()
        assert got[doc_id] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(data).hexdigest())
