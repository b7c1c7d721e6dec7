"""Quality rules, mixing, packing, archives and scoring: plain versions, round trips and held-out texts."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import mixing, packing, ppm_scoring, quality_rules, warc


def test_measurements_equal_plain_ones(documents, texts):
    want = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(again))
    got = quality_rules.ledger(documents)
    assert {r.doc_id: tuple(r[name] for name in quality_rules.MEASURES) for r in got.collect()} == want


def test_policies_and_ablation(spark):
    # Made-up texts, each failing the rules it is named for.
    made_up = {0: "a few words", 1: " ".join(f"word{k}" for k in range(30)), 2: "same five words come again " * 6, 3: " ".join(f"w{k} |" for k in range(30))}
    documents = spark.createDataFrame(list(made_up.items()), "n_words long, text string")
    rows = quality_rules.ledger(documents.withColumnRenamed("n_words", "doc_id"))
    names = list(quality_rules.RULES)
    failed = {r.doc_id: {n for bit, n in enumerate(names) if r.failures >> bit & 1} for r in rows.collect()}
    assert failed == {0: {"few_words"}, 1: set(), 2: {"repeated_phrases"}, 3: {"symbols", "short_words"}}
    assert {r.doc_id for r in rows.where(quality_rules.rejected("base")).collect()} == {0, 2}
    found = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(rows, "2").collect()}
    assert found["few_words"] == (1, 1) and found["symbols"] == (1, 0)
    kept = quality_rules.keep_passing(documents)
    assert kept.columns == documents.columns and [r.n_words for r in kept.collect()] == [1]


def test_mixture_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 500)
    sizes = {"large": 4000, "middle": 900, None: 300, "empty": 0}
    rows = [(k, source, 0 if source == "empty" else 10) for source, n in sizes.items() for k in range(max(n // 10, 3))]
    rows = [(k, source, n) for k, (_, source, n) in enumerate(rows)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    whole = mixing.mixture(documents, F.col("tokens"), epochs=2.0).toPandas()
    used = whole.groupby("source", dropna=False).doc_id.agg(["size", "nunique"])
    assert used["nunique"].tolist() == [400, 90, 30] and used["size"].iloc[0] == 400 and 58 <= used["size"].iloc[2] <= 60
    even = mixing.mixture(documents, F.col("tokens"), budget=3000, entropy=0.9).toPandas()
    share = even.groupby("source", dropna=False).n_tokens.sum() / even.n_tokens.sum()
    assert abs(-(share * np.log(share)).sum() / math.log(3) - 0.9) < 0.02 and abs(even.n_tokens.sum() - 3000) <= 30
    assert even.position.between(0, 1, inclusive="left").all()
    assert mixing.mixed(documents, F.col("tokens"), epochs=2.0).count() == len(whole)
    assert mixing.mixture(documents.limit(0), F.col("tokens"), epochs=2.0).collect() == []


def test_packed_pieces_restore_every_document(documents, texts):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(file), packing.pack(documents, file, size=256).toPandas()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], np.uint32)
        own, at = rows[rows.doc_id == i].sort_values("start"), 0
        for r in own.itertuples():
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    filled = rows.groupby("sequence_id").length.sum()
    assert filled.max() <= 256 and (filled < 256).sum() <= documents.rdd.getNumPartitions()


def test_words_that_differ_in_case_keep_their_own_ids(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    # Made-up texts; the first and second of each pair have other ids.
    texts = ["a <|ENDOFTEXT|> b", "a <|endoftext|> b", "J\u030c x", "j\u030c x", "<|EndOfText|>", "<|startoftext|>", "<|STARTOFTEXT|>"]
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids[0] != ids[1]
    for order in (1, -1):  # whichever a worker meets first
        rows = spark.createDataFrame(list(enumerate(texts))[::order], "doc_id long, text string").coalesce(1)
        got = {r.doc_id: r.ids_crc32 for r in packing.pack(rows, file).collect()}
        assert got == {i: zlib.crc32(np.array([*own, packing.END_ID], np.uint32).tobytes()) for i, own in enumerate(ids)}


def test_archives_return_what_was_written(spark, scratch):
    shared = "<p>WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\né</p>" * 40  # looks like records
    made_up = [(1, "http://a/x y", shared), (2, None, shared), (3, "http://a/3", None), (4, "http://a/4", "short"), (5, "http://a/4", "short"), (6, "http://b", shared), (-7, "http://b", "z" * 2000)]
    folder = f"{scratch}/archive"
    warc.write_pages(spark.createDataFrame(made_up, "page_id long, url string, html string").repartition(3), folder, "2025-01-01T00:00:00Z")
    captures = {c.page_id: c for c in warc.read_captures(spark, folder).withColumn("page_id", warc.metadata_field("page-id")).collect()}
    assert len(captures) == len(made_up)
    for page_id, _, html in made_up:
        c, body = captures[page_id], (html or "").encode()
        assert c.response.payload_digest == "sha1:" + hashlib.sha1(body).hexdigest() and c.request.concurrent_to == c.response.record_id
        if page_id in (1, 2):
            assert c.response.record_type == "revisit" and c.response.refers_to == captures[6].response.record_id
        else:
            assert bytes(c.response.content).endswith(b"\r\n\r\n" + body) and c.response.payload_bytes == len(body)
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".gz")]
    assert sum(len(list(warc.records_in(gzip.open(f)))) for f in files) == 3 * len(made_up)


def test_scores_are_probabilities_and_beat_the_baseline(spark):
    rng = np.random.default_rng(4)
    parts = np.array(["ka", "lo", "mi", "tre", "su", "ven"])
    phrases = [" ".join("".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(8)) for _ in range(40)]  # text has an order
    texts = [" ".join(rng.choice(phrases, 10)) for _ in range(300)] + [None, "", "Zq"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = ppm_scoring.score(documents, F.col("doc_id") % 5 == 2).toPandas().set_index("doc_id")
    words = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in words.items() if i % 5 != 2 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, own in words.items():
        assert rows.base_score[i] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own))
        assert (rows.n_tokens[i], rows.n_known[i], rows.train_tokens[i]) == (len(own), sum(counts[w] > 0 for w in own), total)
    held_out = rows[rows.held_out & (rows.n_tokens > 2)]
    assert (rows.score < 0).all() and held_out.score.sum() > held_out.base_score.sum()


def test_costs_of_what_may_follow_a_context_add_up_to_one(spark):
    seen = [(b"\0\0abra", 3), (b"\0\0abrb", 1), (b"\0\0xbrc", 2), (b"\0\0\0\0\0z", 5)]
    number = {int.from_bytes(run, "big"): n for run, n in seen}
    after = [int.from_bytes(b"\0\0abr" + bytes([c]), "big") for c in range(256)]
    rows = [(key, number.get(key, 0)) for key in {*number, *after}]
    costs = {r.key: r.value for r in ppm_scoring.run_costs(spark.createDataFrame(rows, "key long, n long")).collect()}
    assert sum(math.exp(costs[key]) for key in after) == pytest.approx(1)


def test_plain_archives_and_records_of_no_capture(spark, scratch):
    def record(kind, own, body, *more):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{own}>", *more, f"Content-Length: {len(body)}"]
        return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n" + body + "\r\n\r\n").encode()

    # Made-up archives, one plain and one packed, each with a description of itself.
    for name, opened in (("a.warc", open), ("b.warc.gz", gzip.open)):
        with opened(f"{scratch}/{name}", "wb") as file:
            file.write(record("warcinfo", f"info-{name}", "software: made-up\r\n") + record("response", f"urn:{name}", "HTTP/1.1 200 OK\r\n\r\nhello")
                       + record("metadata", f"m-{name}", "page-id: 7\r\n", f"WARC-Concurrent-To: <urn:{name}>"))
    captures = warc.read_captures(spark, scratch).select("response.record_id", "response.payload_bytes", warc.metadata_field("page-id")).collect()
    assert {tuple(c) for c in captures} == {("<urn:a.warc>", 5, 7), ("<urn:b.warc.gz>", 5, 7)}
