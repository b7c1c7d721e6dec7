"""Near-duplicate documents by MinHash.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches the threshold. The steps:

1. Each document gets 160 minima of universal hash functions, in 32 bands of 5.
   Documents with equal sets are represented by the one with the smallest id.
2. Documents that share a band form candidate families: each is connected with
   the smallest document of its bucket, so a bucket of n gives n - 1 links.
   A pair at similarity 0.8 misses all bands with a probability of 3 in a million.
3. Within a family, signatures are compared first, and pairs that may reach the
   threshold are confirmed on their full shingle sets. Large families are split
   into blocks and dealt out by pairs of blocks.
4. The confirmed links' connected components are the groups of copies.

Words are runs of bytes other than ASCII white space, with A-Z in lower case. A
text shorter than a shingle is one shingle; a null or blank text has none and is
linked with nothing. Rows that repeat an id count as the same document. A null
id forms no links. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import Forest, components, settle
from meterline.llm.text_arrays import Texts, mix, text_chunks

BANDS, ROWS = 32, 5
BLOCK_SHINGLES = 1_000_000
_FACTORS, _SHIFTS = np.random.default_rng(1).integers(0, 2**64 - 1, (2, BANDS * ROWS, 1), np.uint64) | np.uint64(1)


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    start, hashes = texts.windows(width)
    first = np.searchsorted(start, texts.first)
    for i, n in enumerate(texts.n_words):
        if 0 < n < width:
            words = texts.word_hashes[texts.first[i]:texts.first[i + 1]]
            whole = np.uint64(n)
            for word in words:
                whole = mix(np.array([whole ^ word]))[0]
            yield np.array([whole])
        else:
            yield np.unique(hashes[first[i]:first[i + 1]])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set (upper 32 bits)."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 512):
        values = shingles[at:at + 512] * _FACTORS
        values += _SHIFTS
        np.minimum(least, values.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    rows = minima.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys ^ (rows[:, k] + np.uint64(k << 32)))
    return keys.view(np.int64)


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) of (doc_id, text) rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, fold_case=True):
            sizes, keys, bands = [], [], []
            for shingles in shingle_sets(texts, width):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(band_keys(signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bands"])

    return documents.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], threshold: Fraction) -> list[tuple[int, int]]:
    """Links that connect what the full sets' links connect.

    A few documents that share most with the others go first. Whatever they
    leave outside the largest group is then compared with every other document.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    postings, counts = owner[order], np.bincount(shingle)
    begin = np.cumsum(counts) - counts
    ends = np.cumsum(sizes)
    signatures = np.stack([signature(s) for s in sets])
    likely = float(threshold) - 6 * (0.25 / signatures.shape[1]) ** 0.5
    forest = Forest(len(sets))

    def link(one: int) -> None:
        maybe = (signatures == signatures[one]).mean(axis=1) >= likely
        if maybe.sum() < 2:
            return
        own = shingle[ends[one] - sizes[one]:ends[one]]
        runs = counts[own]
        at = np.repeat(begin[own] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
        shared = np.bincount(postings[at], minlength=len(sets))
        union = sizes + sizes[one] - shared
        near = np.flatnonzero(maybe & (threshold.denominator * shared >= threshold.numerator * union))
        forest.join(one, near[near != one]) if len(near) > 1 else None

    common = np.bincount(owner, weights=counts[shingle]) / sizes
    hubs = np.argsort(-common, kind="stable")[:1 + len(sets) // 64]
    for one in hubs:
        link(int(one))
    for one in np.setdiff1d(np.flatnonzero(~forest.largest()), hubs):
        link(int(one))
    return [(int(ids[a]), int(ids[b])) for a, b in forest.links]


def family_links(members: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Confirmed links (a, b) within each family of (family, doc_id, n_shingles, text) rows."""
    total = F.sum("n_shingles")
    n_blocks = F.ceil(total / BLOCK_SHINGLES).cast("int")
    sizes = members.groupBy("family").agg(total.alias("total"), n_blocks.alias("n_blocks"))
    packs = sizes.agg(F.ceil(F.sum("total") / BLOCK_SHINGLES)).first()[0] or 1
    block = F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int")
    # Block i meets every block j, itself included; small families share a pack.
    tiles = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    dealt = (members.join(sizes, "family").withColumn("block", block)
             .select("family", "doc_id", "text", F.explode(tiles).alias("tile"), "n_blocks")
             .withColumn("pack", F.when(F.col("n_blocks") > 1, F.xxhash64("family", "tile")).otherwise(F.pmod(F.xxhash64("family"), F.lit(packs)))))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("i", "ascending"), ("j", "ascending"), ("doc_id", "ascending")])
        ids, sets, links = table.column("doc_id").to_numpy(), [], []
        for _, texts in text_chunks(table.to_batches(), fold_case=True):
            sets += shingle_sets(texts, width)
        keys = np.stack([table.column(c).to_numpy() for c in ("family", "i", "j")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            links += confirmed_links(ids[a:b], sets[a:b], threshold)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.select("pack", "family", "doc_id", "text", "tile.i", "tile.j").groupBy("pack").applyInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5),
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    component_id is the smallest id that links lead to, the document's own
    included; kept marks the documents that carry it.
    """
    documents = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = settle(fingerprints(documents, width))
    filled = prints.where("set_key is not null and doc_id is not null")
    equal = settle(filled.groupBy("set_key").agg(F.min("doc_id").alias("first")))
    chosen = filled.join(equal.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    banded = chosen.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("last > b")
    families = components(banded.join(buckets, "band").select(F.col("doc_id").alias("a"), "b"))
    families = families.unionAll(families.select(F.col("root").alias("node"), "root").distinct())
    members = (chosen.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
               .join(families.select(F.col("node").alias("doc_id"), F.col("root").alias("family")), "doc_id"))
    links = family_links(members.join(documents, "doc_id"), width, threshold)
    # Rows that repeat an id with another text tie that text's set to the id.
    repeated = filled.join(equal, "set_key").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a != b")
    roots = components(links.unionAll(repeated))
    return (prints.join(roots.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"),
                    F.coalesce(F.coalesce("root", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept")))


def keep_one_of_each(documents: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """The documents without those that lead to one with a smaller id; their own columns only."""
    dropped = near_duplicates(documents, width, threshold).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return documents.join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")
