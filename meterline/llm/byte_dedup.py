"""Removing byte strings that repeat across documents, by sorting suffixes.

Every byte covered by a string of `width` bytes that also starts in a document
with a smaller id is removed. Strings never cross documents and are judged on the
input.

Most of a corpus repeats nothing, so only what may repeat is sorted. Each window of
`width` bytes has an anchor: the short string inside it with the smallest hash. Equal
windows have equal anchors, so one whose anchor is in a single document is unique.
The others, cut into fragments of windows with one anchor, are dealt out by anchor.
Each bucket's distinct fragments are joined, and the suffixes that start with a whole
window are sorted by their first `width` bytes; those that agree in them are equal windows.

Anchors are compared by short hashes, which can only add windows to be sorted;
windows are compared byte by byte. Only a fragment that several documents of one chunk
of texts have is known by its 64-bit hash; its bytes are sent once.

Null texts count as empty. Rows that repeat an id never count as each other's
repeats, and those with a null id count as the largest. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.substring_dedup import _LAST, bucket_of, repeated_windows
from meterline.llm.suffixes import prefix_order
from meterline.llm.text_arrays import Texts, covered, mix, range_hashes, text_chunks, window_hashes

BUCKET_BYTES = 1_000_000  # of documents; what may repeat is a part of them
_MOST_WINDOWS = 62  # of a fragment, as one long has a bit for each


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    n, done = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:n], values[width - done:][:n])


def fragments(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: their text, first byte, number of windows, and the anchor's hash."""
    span = min(width * 2 // 3 + 1, _MOST_WINDOWS)
    anchors = sliding_min(window_hashes(texts.values, width - span + 1), span)
    owner = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    start = np.flatnonzero(owner[:len(anchors)] == owner[width - 1:]) if len(anchors) else np.arange(0)
    anchors, owner = anchors[start], owner[start]
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]))[:len(start)]
    run = np.flatnonzero(new)
    since = np.arange(len(start)) - np.repeat(run, np.diff(np.append(run, len(start))))
    cut = np.flatnonzero(since % span == 0)  # an anchor that repeats at once, as in a row of equal letters
    # The smallest hashes are not spread evenly.
    return owner[cut], start[cut], np.diff(np.append(cut, len(start))), mix(anchors[cut])


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive pieces of the data, of the given sizes."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def earlier_windows(text: np.ndarray, begin: np.ndarray, sizes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """For each fragment of the text, bits of the windows that another one has from a smaller document."""
    windows = sizes - width + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    order, new = prefix_order(text, begin[owner] + offset, width)
    ids = first[owner[order]]
    at = order[ids > np.minimum.reduceat(ids, np.flatnonzero(new))[np.cumsum(new) - 1]]
    bits = np.zeros(len(sizes), np.int64)
    np.bitwise_or.at(bits, owner[at], np.int64(1) << offset[at])
    return bits


def anchors(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every anchor."""
    owner, _, _, hashes = fragments(texts, width)
    return owner, hashes


def repeated_fragments(shared: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """(owner, print, at, gone): bits of the repeated windows from byte `at` on.

    shared: owner, print, text, and as `hashes` the anchors that other documents have, too.
    """
    kinds = {"owner": np.int64, "print": np.int32, "at": np.int64, "windows": np.int8, "fragment": np.uint8}

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(b.filter(b.column("hashes").is_valid()) for b in batches):
            text, start, windows, hashes = fragments(texts, width)
            first, found = np.searchsorted(text, np.arange(len(batch) + 1)), np.zeros(len(text), bool)
            for a, b, blobs in zip(first, first[1:], batch.column("hashes").to_pylist()):
                found[a:b] = np.isin(hashes[a:b].astype(np.uint32), np.frombuffer(b"".join(blobs), np.uint32))
            text, start, windows, hashes = (x[found] for x in (text, start, windows, hashes))
            owner, sizes = batch.column("owner").to_numpy()[text], windows + width - 1
            _, same = np.unique(range_hashes(texts.values, start, start + sizes), return_inverse=True)
            smallest = np.full(len(same), _LAST)
            np.minimum.at(smallest, same, owner)
            # A document repeats every window of a fragment that an earlier one has in whole.
            settled = owner > smallest[same]
            bucket = np.where(settled, -1 - owner % n_buckets, bucket_of(hashes, n_buckets))
            order = np.argsort(bucket, kind="stable")
            text, start, bucket, sizes = text[order], start[order], bucket[order], np.where(settled, 0, sizes)[order]
            ends, cuts = np.cumsum(sizes), np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
            data = texts.data[np.arange(sizes.sum()) + np.repeat(start - ends + sizes, sizes)]
            n = np.diff(np.append(cuts, len(bucket)))
            packed = {"owner": owner[order], "print": batch.column("print").to_numpy()[text], "at": start - texts.offsets[text], "windows": windows[order]}
            columns = {name: binary_array(x.astype(kinds[name]).view(np.uint8), n * np.dtype(kinds[name]).itemsize) for name, x in packed.items()}
            columns["fragment"] = binary_array(data, np.add.reduceat(sizes, cuts) if len(cuts) else cuts)
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[cuts])} | columns)

    def judge(table: pa.Table) -> pa.Table:
        owner, prints, at, windows, data = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in kinds.items())
        windows = windows.astype(np.int64)
        gone = (np.int64(1) << windows) - 1
        if table.column("bucket")[0].as_py() >= 0:
            distinct = binary_array(data, windows + width - 1).dictionary_encode()
            which, distinct = distinct.indices.to_numpy(), distinct.dictionary
            first = np.full(len(distinct), _LAST)
            np.minimum.at(first, which, owner)
            sizes = pc.binary_length(distinct).to_numpy().astype(np.int64)
            text = np.frombuffer(b"".join(distinct.to_pylist()), np.uint8)
            earlier = earlier_windows(text, np.cumsum(sizes) - sizes, sizes, first, width)
            gone = np.where(owner > first[which], gone, earlier[which])
        found = gone != 0
        return pa.table({"owner": owner[found], "print": prints[found], "at": at[found], "gone": gone[found]})

    packed = shared.mapInArrow(cut, "bucket long, owner binary, print binary, at binary, windows binary, fragment binary")
    return packed.groupBy("bucket").applyInArrow(judge, "owner long, print int, at long, gone long")


def remove_repeated_bytes(documents: DataFrame, width: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, content (the bytes that stay), n_bytes, n_removed, n_spans."""
    documents = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hashes = repeated_windows(documents, width, anchors, bytes_each=20, with_first=True, kind=np.uint32)
    hashes = hashes.groupBy(F.col("doc_id").alias("owner")).agg(F.collect_list("hashes").alias("hashes"))
    # Rows that repeat an id are told apart by their texts. Both uses of `shared` take all its
    # columns and join by owner alone, so that texts are shuffled once.
    shared = documents.withColumns({"owner": F.coalesce("doc_id", F.lit(int(_LAST))), "print": F.hash("text")}).join(hashes, "owner", "left")
    marks = repeated_fragments(shared, width, size // BUCKET_BYTES + 1)
    marks = marks.groupBy("owner").agg(F.collect_list(F.struct("print", "at", "gone")).alias("marks"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            marks = batch.column("marks")
            row = pc.list_parent_indices(marks).to_numpy()
            text, at, bits = (x.to_numpy() for x in marks.flatten().flatten())
            own = text == batch.column("print").to_numpy()[row]
            mark, window = np.nonzero(bits[own, None] >> np.arange(_MOST_WINDOWS) & 1)
            gone = covered((texts.offsets[row] + at)[own][mark] + window, width, len(texts.data))
            opens = gone & ~np.append(False, gone[:-1])[:len(gone)]
            edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            opens[edges] = gone[edges]
            sizes, removed = np.diff(texts.offsets), texts.sums(gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), binary_array(texts.data[~gone], sizes - removed), pa.array(sizes), pa.array(removed), pa.array(texts.sums(opens))],
                names=["doc_id", "content", "n_bytes", "n_removed", "n_spans"])

    return shared.join(marks, "owner", "left").mapInArrow(cut, "doc_id long, content binary, n_bytes long, n_removed long, n_spans long")
