"""Words and hashes of many texts at once, as NumPy arrays.

Spark hands Python tasks Arrow batches, in which the texts of a column lie one
after the other in a single buffer. The functions here find words and hash
ranges of that buffer without a Python loop per text.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_KINDS = np.zeros(256, np.int8)
_KINDS[[c for c in range(128) if chr(c).isalpha()]] = 1
_KINDS[list(b".,")] = 2
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64 - 1, 256, np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of values[start:end], for arrays of starts and ends."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of `width` consecutive values."""
    start = np.arange(max(len(values) - width + 1, 0))
    return range_hashes(values, start, start + width)


@dataclass
class Texts:
    """Consecutive texts: text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray
    fold_case: bool = False
    split_stops: bool = False  # also end words between an ASCII letter and a comma or full stop

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~_SPACE[self.data]
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        opens = inside & ~before[:-1]
        after = np.append(inside, False)
        closes = inside & ~after[1:]
        # A word also ends where its text does.
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        cut = edges[inside[edges] & inside[edges - 1]]
        if self.split_stops:
            kind = _KINDS[self.data]
            cut = np.union1d(cut, np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1)
        opens[cut] = True
        closes[cut - 1] = True
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    @property
    def start(self) -> np.ndarray:
        """Byte positions at which words start."""
        return self._bounds[0]

    @property
    def end(self) -> np.ndarray:
        """Byte positions just after the words."""
        return self._bounds[1]

    @cached_property
    def first(self) -> np.ndarray:
        """Words of text i are first[i]:first[i + 1]."""
        return np.searchsorted(self.start, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_words)), self.n_words)

    @cached_property
    def values(self) -> np.ndarray:
        """A random 64-bit value for each byte; the same for A-Z and a-z if case is folded."""
        return (_LOWER_VALUES if self.fold_case else _BYTE_VALUES)[self.data]

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return range_hashes(self.values, self.start, self.end)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of `width` words within one text."""
        hashes = window_hashes(self.word_hashes, width)
        start = np.flatnonzero(self.text_of_word[:len(hashes)] == self.text_of_word[width - 1:]) if len(hashes) else np.arange(0)
        return start, hashes[start]

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        total = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return np.diff(total[self.offsets])


def covered(start: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n positions lie in a window of the given width at one of the starts."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, start + width, -1)
    return np.cumsum(change[:n]) > 0


def text_chunks(batches: Iterable[pa.RecordBatch], text: str = "text", fold_case: bool = False,
                split_stops: bool = False, most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches whose texts hold `most` bytes together, or one longer text."""
    for batch in batches:
        column = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
        sizes = pc.binary_length(column).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < len(sizes):
            before = ends[at] - sizes[at]
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            part = column.slice(at, to - at)
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
            data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            yield batch.slice(at, to - at), Texts(data, offsets - offsets[0], fold_case, split_stops)
            at = to
