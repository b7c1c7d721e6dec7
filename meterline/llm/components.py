"""Connected components of links between documents.

Links are a DataFrame of long columns `a` and `b`. The work alternates two
steps until nothing changes: large-star connects each node's larger neighbours
to its smallest neighbour, small-star connects its smaller ones. Both are
minimum aggregates and joins, so no task holds a node's whole neighbourhood.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import work_root


def settle(df: DataFrame) -> DataFrame:
    """Write the rows to the session's shared checkpoint folder and go on from there."""
    work_root(df.sparkSession)
    return df.checkpoint()


def large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    lower = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).unionAll(lower).distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every linked node but the roots; the root is the smallest node reachable.

    Self-links and repeated links don't matter; no links give no rows.
    """
    links = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    seen = None
    while True:
        # Links only ever move to smaller nodes, so an unchanged digest means that all is settled.
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == seen or not digest[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = digest
        links = settle(small_star(large_star(links)))


class Forest:
    """Groups of positions 0..n-1 within one task; joining two groups keeps one link."""

    def __init__(self, n: int):
        self.group = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def join(self, one: int, others: np.ndarray) -> None:
        """Link one position with others, keeping only links between separate groups."""
        groups, at = np.unique(self.group[others], return_index=True)
        new = groups != self.group[one]
        if new.any():
            self.links += [(one, int(x)) for x in others[at[new]]]
            self.group[np.isin(self.group, groups[new])] = self.group[one]

    def largest(self) -> np.ndarray:
        """Marks the positions of the largest group."""
        return self.group == np.bincount(self.group).argmax()
