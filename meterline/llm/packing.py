"""Packing documents into training sequences of a fixed length.

Documents are tokenized and end with an end token. Whole sequences are cut off a
long document; what remains goes to a partly filled sequence. For each fill
level the packer knows how many sequences stand at it, and it places a piece so
that the sum of the squares of these counts grows least. Varied levels keep a fit
at hand for whatever comes next. What is still partly filled when a task's
documents end is cut anew and laid end to end, so only one sequence per task is
padded.

Each task packs the documents of its own partition: nothing is shuffled, and a
task that runs again gives the same rows as long as its input comes in the same
order, as it does from files. Sequence ids hold the partition's number.

Null and empty texts consist of the end token. Repeated rows are packed each for
itself. An empty table gives no rows. Further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm.text_arrays import Texts, text_chunks

END_ID = 1
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_KNOWN_WORDS = 500_000


class WordTokenizer:
    """Tokenizes each distinct word once.

    For tokenizers that drop white space and never join letters with a comma or
    full stop. Words that differ in case are distinct: special tokens and some
    combined characters are read before the tokenizer lowers the case.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[int, bytes] = {}

    def ids(self, texts: Texts) -> Iterator[np.ndarray]:
        """Each text's token ids."""
        hashes, word = np.unique(texts.word_hashes, return_inverse=True)
        first = np.zeros(len(hashes), np.int64)
        first[word] = np.arange(len(word))  # any place of the word will do
        keys = hashes.tolist()
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        data, start, end = texts.data.tobytes(), texts.start[first].tolist(), texts.end[first].tolist()
        words = [data[start[k]:end[k]].decode() for k in new]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        packed, at = np.fromiter(chain.from_iterable(found), np.uint32).tobytes(), 0
        for k, ids in zip(new, found):
            self.known[keys[k]] = packed[at:at + 4 * len(ids)]
            at += 4 * len(ids)
        parts = [self.known[h] for h in keys]
        flat = np.frombuffer(b"".join(parts), np.uint32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        begin = np.cumsum(sizes) - sizes
        lengths = sizes[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(begin[word] - ends[:-1], lengths) + np.arange(ends[-1])
        tokens = flat[at]
        for a, b in zip(ends[texts.first[:-1]], ends[texts.first[1:]]):
            yield tokens[a:b]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer that a worker keeps from task to task, with the words it knows."""
    return WordTokenizer(definition)


class Packer:
    """Places pieces into sequences and returns the rows of those that are full."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.levels: list[list[list]] = [[] for _ in range(size)]  # the sequences at each fill level
        self.counts = np.zeros(size + 1, np.int64)

    def _rows(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for doc_id, start, ids, doc_tokens in pieces:
            rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), doc_tokens, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1
        return rows

    def add(self, doc_id: int | None, ids: np.ndarray) -> list[tuple]:
        rows, whole = [], len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            rows += self._rows([(doc_id, start, ids[start:start + self.size], len(ids))])
        rest = len(ids) - whole
        if not rest:
            return rows
        # Growth of the sum of squares, halved, when a sequence moves up from each level.
        growth = self.counts[rest:] - self.counts[:self.size + 1 - rest] + 1.0
        growth[self.counts[:len(growth)] == 0] = np.inf
        growth[0] = self.counts[rest] + 0.5
        growth[-1] -= 0.5 if len(growth) > 1 else 0
        level = int(growth.argmin())
        pieces = self.levels[level].pop() if level else []
        pieces.append((doc_id, whole, ids[whole:].copy(), len(ids)))
        self.counts[level] -= level > 0
        if level + rest == self.size:
            return rows + self._rows(pieces)
        self.levels[level + rest].append(pieces)
        self.counts[level + rest] += 1
        return rows

    def finish(self) -> list[tuple]:
        """The rows of what is partly filled, cut anew so that one sequence at most is padded."""
        rows, pieces, room = [], [], self.size
        for doc_id, start, ids, doc_tokens in (p for level in self.levels for sequence in level for p in sequence):
            while len(ids):
                pieces.append((doc_id, start, ids[:room], doc_tokens))
                start, taken, ids = start + min(room, len(ids)), min(room, len(ids)), ids[room:]
                room -= taken
                if not room:
                    rows, pieces, room = rows + self._rows(pieces), [], self.size
        return rows + (self._rows(pieces) if pieces else [])


def pack(documents: DataFrame, tokenizer_file: str, size: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence.

    doc_id; start: the document's tokens before the piece; length; ids_crc32 of
    the ids as little-endian 32-bit integers; doc_tokens with the end token;
    sequence_id; offset in the sequence.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = word_tokenizer(definition), Packer(size, TaskContext.get().partitionId() << 40)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names=names)

        for part, texts in text_chunks(batches, split_stops=True):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.ids(texts)):
                rows += packer.add(doc_id, np.append(ids, np.uint32(END_ID)))
            if rows:
                yield batch(rows)
        if rows := packer.finish():
            yield batch(rows)

    return documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, SCHEMA)
