"""Near-duplicate embeddings: pairs of one label with a cosine above a threshold.

Equal vectors are counted once. The others of a label are dealt into blocks, and
each pair of blocks is one tile. A tile multiplies vectors rounded to 8-bit
integers. What rounding took from each vector is known exactly, which bounds the
error of every product: only pairs whose bounds lie on both sides of the
threshold are computed again in double precision. A tile returns a number of
links for each vector and enough links to connect the groups, never all pairs.

Vectors that are null, zero, or hold null or non-finite components, and those
without a label, are linked with nothing; nor are vectors of different lengths.
Rows that repeat an id are separate vectors with one id. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import Forest, components, settle

BLOCK = 4096
_ROWS = 512


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, scales, and the length of what rounding took from each vector."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def near_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each unit vector on the left, the right ones whose cosine reaches the threshold."""
    (a, a_scale, a_lost), (b, b_scale, b_lost) = quantised(left), quantised(right)
    exact = np.float32 if left.shape[1] * 127 * 127 < 1 << 24 else np.float64  # holds every integer sum
    b = b.T.astype(exact)
    for at in range(0, len(a), _ROWS):
        rows = slice(at, at + _ROWS)
        product = (a[rows].astype(exact) @ b) * a_scale[rows, None] * b_scale
        slack = a_lost[rows, None] + (1 + a_lost[rows, None]) * b_lost + 1e-9
        linked = product - slack >= threshold
        i, j = np.nonzero((product + slack >= threshold) & ~linked)
        for part in range(0, len(i), 100_000):
            x, y = i[part:part + 100_000], j[part:part + 100_000]
            linked[x, y] = np.einsum("ij,ij->i", left[rows][x], right[y]) >= threshold
        for k in np.flatnonzero(linked.any(axis=1)):
            yield at + int(k), np.flatnonzero(linked[k])


def _usable(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a digest for each vector that can be compared."""
    for batch in batches:
        digests = []
        for vector, label in zip(batch.column("embedding"), batch.column("label")):
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid and label.is_valid else np.zeros(0)
            good = len(values) and np.isfinite(values).all() and values.any()
            digests.append(hashlib.blake2b((values + 0.0).tobytes(), digest_size=16).digest() if good else None)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], names=[*batch.schema.names, "digest"])


def _tile_links(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        vectors = np.stack(table.column("embedding").to_numpy()).astype(np.float64)
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
        for one, near in near_pairs(unit[left], unit[right], threshold):
            one, near = left[one], right[near]
            near = near[near != one]
            links[one] += copies[near].sum()
            if i != j:
                links[near] += copies[one]
            if len(near):
                forest.join(int(one), near)
        linked = np.flatnonzero(links)
        a, b = np.array(forest.links, np.int64).reshape(-1, 2).T
        none = pa.nulls
        return pa.table({
            "digest": pa.concat_arrays([table.column("digest").combine_chunks().take(pa.array(linked)), none(len(a), pa.binary())]),
            "label": pa.concat_arrays([table.column("label").combine_chunks().take(pa.array(linked)), none(len(a), pa.int64())]),
            "n": pa.concat_arrays([pa.array(links[linked]), none(len(a), pa.int64())]),
            "a": pa.concat_arrays([none(len(linked), pa.int64()), pa.array(ids[a])]),
            "b": pa.concat_arrays([none(len(linked), pa.int64()), pa.array(ids[b])])})

    return run


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.98, key: str = "vec_id",
                           vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    n_links: other vectors linked directly; component_id: the smallest id that
    links lead to; kept: whether that is its own.
    """
    rows = embeddings.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("embedding"), F.col(label).cast("long").alias("label"))
    rows = settle(rows.mapInArrow(_usable, "vec_id long, embedding array<double>, label long, digest binary"))
    distinct = settle(rows.where("digest is not null").groupBy("label", "digest")
                      .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
                      .withColumn("dim", F.size("embedding")))
    sizes = distinct.groupBy("label", "dim").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    tiles = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    dealt = (distinct.join(sizes, ["label", "dim"]).withColumn("block", F.pmod(F.hash("digest"), "n_blocks"))
             .withColumn("tile", F.explode(tiles)).select("*", "tile.i", "tile.j").drop("tile"))
    found = settle(dealt.groupBy("label", "dim", "i", "j").applyInArrow(_tile_links(threshold), "digest binary, label long, n long, a long, b long"))
    counts = found.where("digest is not null").groupBy("label", "digest").agg(F.sum("n").alias("n"))
    roots = components(found.where("a is not null").select("a", "b"))
    groups = (distinct.select("label", "digest", "copies", F.col("vec_id").alias("first")).join(counts, ["label", "digest"], "left")
              .join(roots, F.col("first") == F.col("node"), "left")
              .select("label", "digest", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("root", "first").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id", "label", "digest").join(groups, ["label", "digest"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))
