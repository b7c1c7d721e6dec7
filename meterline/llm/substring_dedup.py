"""Removing passages that repeat across documents, by hashes of word windows.

Every run of `width` consecutive words gets a Rabin-Karp hash. The hashes are
dealt out in packed blocks; a window that also starts in a document with a
smaller id is a repeat. Every word covered by a repeated window is removed, so
overlapping windows merge into maximal spans. Windows are judged on the input,
never on what other removals leave.

Equal windows must meet in one task, and neighbouring ones should, so that a
repeated passage comes back as a few rows. Windows are therefore dealt by the
smallest hash of eight words within them, which about twenty neighbours share.
A phrase that very many documents have in different surroundings would crowd one
task; windows are counted beforehand, and crowded ones are dealt one by one.

Tasks first settle what repeats among their own documents and pass on one
document per window, so a passage that a third of all documents share reaches
the task that counts it once per chunk of texts.

Words are runs of bytes other than ASCII white space, unchanged. Null and blank
texts have none and yield an empty text. Rows that repeat an id never count as
each other's repeats, and those with a null id count as the largest. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.text_arrays import Texts, covered, mix, text_chunks, window_hashes

BUCKET_WINDOWS = 2_000_000
CROWDED = 4  # times BUCKET_WINDOWS
RUN_WORDS = 8
_LAST = np.iinfo(np.int64).max
_PACKED = "bucket long, ids binary, counts binary, hashes binary"


def owner_ids(column: pa.Array) -> np.ndarray:
    """Document ids; null counts as the largest."""
    return pc.fill_null(column, _LAST).to_numpy(zero_copy_only=False)


def split_repeats(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct (id, hash) pair stands, by hash and id, and which have the hash in common with a smaller id."""
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    new_hash = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    distinct = new_hash | np.append(True, ids[1:] != ids[:-1])[:len(hashes)]
    return order[distinct], ~new_hash[distinct]


def bucket_of(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)


def packed_rows(buckets: np.ndarray, ids: np.ndarray, hashes: np.ndarray) -> Iterator[tuple]:
    """A row for each bucket: its ids, how many hashes each has, and the hashes."""
    order = np.lexsort((ids, buckets))
    buckets, ids, hashes = buckets[order], ids[order], hashes[order]
    cuts = [*np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])), len(buckets)]
    for a, b in zip(cuts, cuts[1:]):
        starts = np.flatnonzero(np.append(True, ids[a + 1:b] != ids[a:b - 1]))
        counts = np.diff(np.append(starts, b - a)).astype(np.int32)
        yield int(buckets[a]), ids[a:b][starts].tobytes(), counts.tobytes(), hashes[a:b].tobytes()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    bucket, *blobs = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), *(pa.array(x, pa.binary()) for x in blobs)],
                                      names=["bucket", "ids", "counts", "hashes"])


def word_windows(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every window of words."""
    start, hashes = texts.windows(width)
    return texts.text_of_word[start], hashes


def smallest_runs(texts: Texts, width: int) -> np.ndarray:
    """The smallest hash of RUN_WORDS words within each window, spread evenly again."""
    run = min(RUN_WORDS, width)
    low, reach = window_hashes(texts.word_hashes, run), run
    while reach < width:
        step = min(reach - run + 1, width - reach)
        low, reach = np.minimum(low[:-step], low[step:]), reach + step
    return mix(low[texts.windows(width)[0]])


def repeated_windows(documents: DataFrame, width: int, windows: Callable = word_windows, bytes_each: int = 7,
                     with_first: bool = False, kind: type = np.uint64, deal_by: Callable | None = None) -> DataFrame:
    """(doc_id, hashes): windows of each document that also start in one with a smaller id.

    bytes_each: about how many bytes of text there are to a window; with_first:
    also give the repeated windows of the first document that has them; kind: of
    the hashes within a bucket, where np.uint32 suffices for a first selection;
    deal_by: a value for each window that decides where it is counted, the same for
    equal windows (by default its hash).
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = size // bytes_each // BUCKET_WINDOWS + 1

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, texts in text_chunks(batches):
            owner, hashes = windows(texts, width)
            if len(owner):
                ids = owner_ids(batch.column("doc_id"))[owner]
                at, later = split_repeats(ids, hashes)
                yield ids[at], hashes[at], later, bucket_of((deal_by(texts, width) if deal_by else hashes)[at], n_buckets)

    def sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, later, buckets in dealt(batches):
            found, n = np.unique(buckets[~later], return_counts=True)
            yield pa.RecordBatch.from_pydict({"bucket": found, "n": n})

    # At most one number for every CROWDED * BUCKET_WINDOWS windows of the corpus.
    crowded = np.array([row.bucket for row in documents.mapInArrow(sizes, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
                        .where(F.col("n") > CROWDED * BUCKET_WINDOWS).collect()] if deal_by else [], np.int64)

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, later, buckets in dealt(batches):
            if len(crowded):
                buckets = np.where(np.isin(buckets, crowded), n_buckets + bucket_of(hashes, n_buckets), buckets)
            buckets[later] = -1 - ids[later] % n_buckets  # settled here, only to be passed on
            if with_first:
                first = np.flatnonzero(later[1:] & ~later[:-1])
                buckets = np.append(buckets, -1 - ids[first] % n_buckets)
                ids, hashes = np.append(ids, ids[first]), np.append(hashes, hashes[first])
            yield _batch(list(packed_rows(buckets, ids, hashes.astype(kind))))

    def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        joined = [np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("ids", np.int64), ("counts", np.int32), ("hashes", kind))]
        return np.repeat(joined[0], joined[1]), joined[2]

    def repeated(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, hashes = unpacked(table)
        if table.column("bucket")[0].as_py() >= 0:
            at, found = split_repeats(ids, hashes)
            ids, hashes = ids[at], hashes[at]
            if with_first:
                found[:-1] |= found[1:]
            ids, hashes = ids[found], hashes[found]
        return ids, hashes

    def by_document(ids: np.ndarray, hashes: np.ndarray) -> pa.Table:
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        cuts = [*np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)]), len(ids)]
        return pa.table({"doc_id": pa.array(ids[cuts[:-1]], pa.int64()),
                         "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def packed(table: pa.Table) -> pa.Table:
        ids, hashes = repeated(table)
        return pa.Table.from_batches([_batch(list(packed_rows(ids % n_buckets, ids, hashes)) if len(ids) else [])])

    buckets, result = documents.mapInArrow(spread, _PACKED).groupBy("bucket"), "doc_id long, hashes binary"
    if deal_by:
        return buckets.applyInArrow(lambda table: by_document(*repeated(table)), result)
    # Dealt by hash, a document's windows are in all buckets. A row for each document and
    # bucket would be far more rows than documents, so they come together in blocks.
    return buckets.applyInArrow(packed, _PACKED).groupBy("bucket").applyInArrow(lambda table: by_document(*unpacked(table)), result)


def with_repeats(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """The documents with an array column `hashes` of packed repeated windows, or null."""
    repeats = repeats.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("hashes").alias("hashes"))
    return documents.join(repeats, F.coalesce("doc_id", F.lit(int(_LAST))) == F.col("of"), "left").drop("of")


def removed_runs(hashes: np.ndarray, repeats: list[bytes], width: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of a document's n units go, and the (from, to) of each run of them."""
    again = np.isin(hashes, np.frombuffer(b"".join(repeats), np.uint64))
    gone = covered(np.flatnonzero(again), width, n)
    return gone, np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2)


def remove_repeats(documents: DataFrame, width: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, text, n_words, n_removed, spans.

    text: the words that stay, joined by single spaces; spans: (from, to) word
    positions of the removed runs, `to` not included.
    """
    documents = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    joined = with_repeats(documents, repeated_windows(documents, width, deal_by=smallest_runs))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            found = batch.column("hashes").to_pylist()
            start, hashes = texts.windows(width) if any(found) else (np.arange(0), None)
            first = np.searchsorted(start, texts.first)
            data, kept, removed, spans = texts.data.tobytes(), [], [], []
            for i, blobs in enumerate(found):
                words = data[texts.offsets[i]:texts.offsets[i + 1]].split()
                runs = []
                if blobs:
                    gone, edges = removed_runs(hashes[first[i]:first[i + 1]], blobs, width, len(words))
                    runs = [{"from": int(a), "to": int(b)} for a, b in edges]
                    words = list(compress(words, ~gone))
                kept.append(b" ".join(words))
                removed.append(int(texts.n_words[i]) - len(words))
                spans.append(runs)
            span = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(texts.n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span)],
                names=["doc_id", "text", "n_words", "n_removed", "spans"])

    return joined.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long, spans array<struct<from: long, to: long>>")
