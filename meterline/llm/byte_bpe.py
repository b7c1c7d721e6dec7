"""Byte-level BPE: texts to token ids and back, by a published vocabulary of ranks.

A text is first split into pre-tokens: an English contraction such as 've, or a run
of letters, of digits or of other characters, each with a space before it if there
is one, or white space. Most of them are whole entries of the vocabulary, and a
minimal perfect hash finds these many at a time; what lies at the slot is compared
byte by byte. The others are merged from single bytes, always the pair of lowest
rank first and of equal ones the leftmost. The parts form a linked list and the
pairs a heap, so that even a run of a million letters is merged in due time.

Letters, digits and white space are those of the library that defines these
vocabularies, read from it when an encoder is made.

Null texts count as empty and have no tokens. Special tokens are ordinary text.
Repeated rows are encoded each for itself. An empty table gives no rows. Further
columns are ignored.
"""

from __future__ import annotations

import base64
import heapq
import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.perfect_hash import PerfectHash
from meterline.llm.text_arrays import Texts, range_hashes, text_chunks

OTHER, LETTER, DIGIT, SPACE = range(4)
# Contractions by their letters after the apostrophe.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
_KNOWN_PIECES = 100_000
_CHUNK_BYTES = 1 << 19


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """For each code point: letter, digit, white space or other."""
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (SPACE, r"\s")):
        matcher = tiktoken.Encoding("one class", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        members = bytes(matcher.encode_ordinary(everything)).decode()  # unmatched characters are passed over
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    return classes


def pre_tokens(texts: Texts) -> np.ndarray:
    """Byte positions at which pre-tokens start; each ends where the next one or its text does."""
    code = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    if not len(code):
        return np.zeros(0, np.int64)
    at = None
    if len(code) < len(texts.data):
        width = 1 + (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
        at = np.cumsum(width) - width
    kind, n = character_classes()[code], len(code)
    first = np.zeros(n + 3, bool)  # where texts start, and after the last one
    edges = texts.offsets if at is None else np.searchsorted(at, texts.offsets)
    first[np.minimum(edges, n)] = True
    starts = first[:n].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # Before other characters, the last white space stands alone, or joins them if it is a space.
    after = np.flatnonzero(starts[1:] & ~first[1:n] & (kind[:-1] == SPACE)) + 1
    starts[after - 1] = True
    starts[after[code[after - 1] == 0x20]] = False
    quotes = np.flatnonzero(starts & (code == ord("'")))
    padded = np.append(code, np.zeros(3, np.uint32))
    for letters in CONTRACTIONS:
        found = quotes
        for k, letter in enumerate(letters, 1):
            found = found[(padded[found + k] == ord(letter)) & ~first[found + k]]
        starts[found + 1] = False
        end = found + 1 + len(letters)
        starts[end[end < n]] = True
    return np.flatnonzero(starts) if at is None else at[starts]


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; zeros follow the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


class Vocabulary:
    """Tokens by id, and the ids of many byte strings at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        keys = list(ranks)
        sizes = np.fromiter(map(len, keys), np.int64, len(keys))
        data = np.frombuffer(b"".join(keys), np.uint8)
        start = np.cumsum(sizes) - sizes
        hashes = self._hashes(data, start, start + sizes)
        self.hash = PerfectHash(hashes)
        slot = self.hash.slots(hashes)
        self.data, self.start, self.size, self.id = data, np.zeros_like(start), np.zeros_like(sizes), np.zeros_like(sizes)
        self.start[slot], self.size[slot], self.id[slot] = start, sizes, list(ranks.values())

    @staticmethod
    def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return range_hashes(Texts(data, np.zeros(1)).values, start, end)

    def ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The id of each data[start:end], or -1 where the vocabulary lacks it."""
        slot, size = self.hash.slots(self._hashes(data, start, end)), end - start
        equal = self.size[slot] == size
        here, there, left = _words(data), _words(self.data), np.flatnonzero(equal)
        for done in range(0, int(self.size.max(initial=0)), 8):
            rest = size[left] - done
            spare = np.uint64(8) * np.clip(8 - rest, 0, 7).astype(np.uint64)
            same = (here[start[left] + done] ^ there[self.start[slot[left]] + done]) << spare == 0
            equal[left[~same]] = False
            left = left[same & (rest > 8)]
            if not len(left):
                break
        return np.where(equal, self.id[slot], -1)

    def merged(self, piece: bytes) -> list[int]:
        """The ids of a byte string, merged from its single bytes."""
        n, rank_of = len(piece), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n))  # the parts next to the one that starts at i
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            gone = after[i]
            if gone < 0 or gone >= n or after[gone] != end:
                continue  # one of the two parts has changed
            after[i], after[gone] = end, -1
            before[end] = i
            if end < n and (rank := rank_of(piece[i:after[end]])) is not None:
                heapq.heappush(heap, (rank, i, after[end]))
            if i and (rank := rank_of(piece[before[i]:end])) is not None:
                heapq.heappush(heap, (rank, before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(piece[i:after[i]]))
            i = after[i]
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ranks file: a line for each token, in base 64, and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder:
    """Encodes chunks of texts, and remembers pieces that it had to merge, for as long as they keep coming."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary: Vocabulary = vocabulary
        self.known: dict[bytes, bytes] = {}  # ids as 32-bit numbers
        self.older: dict[bytes, bytes] = {}

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin."""
        start = pre_tokens(texts)
        end = np.append(start[1:], len(texts.data))
        ids = self.vocabulary.ids(texts.data, start, end)
        misses, data, merged = np.flatnonzero(ids < 0), texts.data.tobytes(), []
        if len(self.known) > _KNOWN_PIECES:
            self.older, self.known = self.known, {}
        for a, b in zip(start[misses].tolist(), end[misses].tolist()):
            piece = data[a:b]
            found = self.known.get(piece)
            if found is None:
                found = self.known[piece] = self.older.get(piece) or np.array(self.vocabulary.merged(piece), np.int32).tobytes()
            merged.append(found)
        sizes = np.ones(len(ids), np.int64)
        sizes[misses] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat, whole = np.zeros(ends[-1], np.int32), np.zeros(ends[-1], bool)
        hits = ends[:-1][ids >= 0]
        whole[hits], flat[hits] = True, ids[ids >= 0]
        flat[~whole] = np.frombuffer(b"".join(merged), np.int32)
        return flat, ends[np.searchsorted(start, texts.offsets)]


@lru_cache(maxsize=1)
def kept_encoder(vocabulary: bytes) -> Encoder:
    """The encoder that a worker keeps from task to task, with the pieces it knows."""
    return Encoder(pickle.loads(vocabulary))


def _decoded(ids: pa.ListArray, tokens: dict[int, bytes]) -> pa.Array:
    """The bytes that each list of ids stands for."""
    flat, ends = ids.values.to_numpy(), ids.offsets.to_pylist()
    return pa.array([b"".join(map(tokens.__getitem__, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.binary())


def encode(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """One row per document: doc_id and its token ids.

    decoded: also return what the ids decode to, in a column `content`, to compare it with the text.
    """
    vocabulary = pickle.dumps(Vocabulary(ranks))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(vocabulary)
        for part, texts in text_chunks(batches, most=_CHUNK_BYTES):
            flat, offsets = encoder.ids(texts)
            columns = {"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))}
            if decoded:
                columns["content"] = _decoded(columns["ids"], encoder.vocabulary.tokens)
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids array<int>" + ", content binary" * decoded
    return documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of `encode` with the bytes that their ids stand for, in a column `content`."""
    tokens = {rank: token for token, rank in ranks.items()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("content", _decoded(batch.column("ids"), tokens))

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, content binary")
