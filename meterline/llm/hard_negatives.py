"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

An anchor's positives are the rows of its label with the largest inner products.
For each positive, its hard negatives are the rows of other labels that score
highest within a window given in percent of the positive's score, so that
neither easy rows nor likely mislabelled ones are taken.

Candidates are searched with cover trees. One more component brings all of them to the same
norm; the angle between two vectors then decides their inner product with an
anchor. Each level of a tree covers its rows by centres within a radius, and
every centre knows the angle to the farthest row below it. That bounds all their
products: nodes are visited best bound first, those outside the window or below
what is already found are skipped, and the rows of a leaf are multiplied exactly.

Anchors and candidates are dealt into blocks, and each pair of blocks is one task's
work, which returns only its best rows. So the work grows with anchors times
candidates, less what the bounds rule out, whatever the sizes of the labels.

Vectors are whole numbers (see `vectors.fixed_point`), so scores are exact and
ties real; they go to the smaller id. Rows with a null id, label, vector or
component take no part, nor do vectors of another length than most. Of rows that
repeat an id one counts, that with the smallest label and vector. Further columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.components import settle
from meterline.llm.vectors import usable

CANDIDATES = 32_768  # in a block
ANCHORS = 1_024  # in a block
_TREE = 4_096  # rows of one tree
_RADII = [2.0 ** -level for level in range(6)]  # angles, level by level
_LEAF = 16
FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


@dataclass
class Node:
    """Rows to multiply, and covered groups of further rows."""

    points: np.ndarray
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    radii: np.ndarray = field(default_factory=lambda: np.zeros(0))


class CoverTree:
    """Exact searches for the largest inner products within a window."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        squares = (vectors ** 2).sum(axis=1)
        self.norm = np.sqrt(squares.max(initial=0)) or 1.0
        self.unit = np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)]) / self.norm
        parts = [self._grown(np.arange(at, min(at + _TREE, len(ids))), 0) for at in range(0, len(ids), _TREE)]
        self.root = Node(np.concatenate([p.points for p in parts]), [c for p in parts for c in p.children],
                         np.concatenate([p.centres for p in parts]), np.concatenate([p.radii for p in parts]))

    def _grown(self, rows: np.ndarray, level: int) -> Node:
        if len(rows) <= _LEAF or level == len(_RADII):
            return Node(rows)
        unit = self.unit[rows].astype(np.float32)
        near, free, node = unit @ unit.T >= np.cos(_RADII[level]), np.ones(len(rows), bool), Node(rows)
        alone, centres, radii = [], [], []
        for centre in range(len(rows)):
            if free[centre]:
                group = np.flatnonzero(near[centre] & free)
                free[group] = free[centre] = False
                if len(group) <= _LEAF:  # not worth a bound
                    alone += [centre, *group[group != centre]]
                    continue
                node.children.append(self._grown(rows[group], level + 1))
                centres.append(rows[centre])
                radii.append(np.arccos(np.clip((self.unit[rows[group]] @ self.unit[rows[centre]]).min(), -1, 1)) + 1e-7)
        node.points, node.centres, node.radii = rows[np.array(alone, np.int64)], np.array(centres, np.int64), np.array(radii)
        return node

    def searches(self, anchor: int, label: int, vector: np.ndarray, same_label: bool, k: int,
                 windows: list[tuple[float, float]]) -> Iterator[list[tuple[int, int]]]:
        """For each window from low to high, the k best (score, id), and whatever ties with the last."""
        products: dict[int, tuple] = {}  # windows share them
        reach = self.norm * (np.sqrt(vector @ vector) or 1.0)
        slack = 1e-7 * reach

        def measured(node: Node) -> tuple:
            if id(node) not in products:
                points = node.points[(self.labels[node.points] == label) == same_label]
                points = points[self.ids[points] != anchor]
                angle = np.arccos(np.clip(self.vectors[node.centres] @ vector / reach, -1, 1))
                products[id(node)] = (points, self.vectors[points] @ vector, reach * np.cos(np.maximum(angle - node.radii, 0)) + slack,
                                      reach * np.cos(np.minimum(angle + node.radii, np.pi)) - slack)
            return products[id(node)]

        for low, high in windows:
            found: list[tuple[int, int]] = []
            heap, order = [(-np.inf, 0, self.root)], 0
            while heap and (len(found) < k or -heap[0][0] >= found[k - 1][0]):
                node = heapq.heappop(heap)[2]
                points, scores, upper, lower = measured(node)
                least = max(low, found[k - 1][0]) if len(found) >= k else low
                fit = np.flatnonzero((scores >= least) & (scores <= high))
                if len(fit) > k:
                    fit = fit[scores[fit] >= np.partition(scores[fit], -k)[-k]]
                found = sorted([*found, *zip(scores[fit].astype(np.int64).tolist(), self.ids[points[fit]].tolist())], key=lambda x: (-x[0], x[1]))[:k]
                for child in np.flatnonzero((upper >= least) & (lower <= high)):
                    order += 1
                    heapq.heappush(heap, (-min(upper[child], high), order, node.children[child]))
            yield found


def _search(same_label: bool, k: int, window: tuple[int, int]):
    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        def vectors(table: pa.Table) -> np.ndarray:
            values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column("vector").chunks] or [np.zeros(0)])
            return values.reshape(table.num_rows, -1).astype(np.float64) if table.num_rows else np.zeros((0, 0))

        found = []
        if candidates.num_rows and anchors.num_rows:
            left, right = vectors(candidates), vectors(anchors)
            if np.abs(left).max() * np.abs(right).max() * left.shape[1] >= 1 << 53:
                raise OverflowError("the vectors' components are too large for exact scores")
            tree = CoverTree(candidates.column("vec_id").to_numpy(), candidates.column("label").to_numpy(), left)
            for anchor, label, vector, given in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), right, anchors.column("positives").to_pylist()):
                positives = [(p["id"], p["score"]) for p in given] if given else [(None, None)]
                windows = [(-(-window[0] * s // 100), window[1] * s // 100) if given else (-np.inf, np.inf) for _, s in positives]
                for (positive, own), best in zip(positives, tree.searches(anchor, label, vector, same_label, k, windows)):
                    found += [(anchor, positive, own, other, score) for score, other in best]
        columns = zip(*found) if found else [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=[part.split()[0] for part in FOUND.split(", ")])

    return run


def _best(candidates: DataFrame, anchors: DataFrame, blocks: tuple[int, int], same_label: bool, k: int, window: tuple[int, int] = (0, 0)) -> DataFrame:
    """The k best rows for each anchor and positive, ranked from 1."""
    n_candidates, n_anchors = blocks

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    candidates = candidates.select(*[F.col(c).alias(c) for c in candidates.columns])  # own columns, though both sides come from one table
    left, right = dealt(candidates, "i", n_candidates, "j", n_anchors), dealt(anchors, "j", n_anchors, "i", n_candidates)
    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(_search(same_label, k, window), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """A row per anchor, positive and negative: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    anchors: which rows are anchors, a condition on the table's columns; window:
    the percentages of a positive's score between which a negative must lie.
    """
    given = rows.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<long>").alias("vector"),
                        F.coalesce(anchors, F.lit(False)).alias("anchor"))
    single = (usable(given.where("vec_id is not null and label is not null"), "vector")
              .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*"))
    single = settle(single)
    sizes = single.agg(F.count("*"), F.count_if("anchor")).first()
    blocks = (-(-sizes[0] // CANDIDATES) or 1, -(-sizes[1] // ANCHORS) or 1)
    candidates, chosen = single.drop("anchor"), single.where("anchor").drop("anchor")
    pair = F.struct(F.col("other_id").alias("id"), "score")
    near = _best(candidates, chosen.withColumn("positives", F.lit(None).cast("array<struct<id: long, score: long>>")), blocks, True, positives)
    near = settle(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(pair).alias("positives")))
    found = _best(candidates, chosen.join(near, "vec_id"), blocks, False, negatives, window)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
