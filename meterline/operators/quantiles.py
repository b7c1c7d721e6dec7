"""Exact lower quantiles of many columns without sorting a whole column in one task.

For each (column, p) the wanted value is the one at 1-based position
``ceil(p * n)`` among the column's ``n`` sorted non-NULL values.

1. One aggregation gives ``n`` and approximate quantiles at ``p - d`` and
   ``p + d`` (Greenwald-Khanna, rank error at most ``n / accuracy``). Since
   ``d`` exceeds that error, the exact value lies in ``[lo, hi]``.
2. A second pass counts, per target, the values below ``lo`` and the distinct
   values inside ``[lo, hi]`` with their multiplicities; partial aggregation
   collapses repeated values before the shuffle.
3. A running sum over the bracketed values (a few per cent of a column at
   most, grouped per target) finds the value where the position is reached.

A target whose bracket turns out not to contain its position (only possible
if the approximation broke its bound) is recomputed with the column's full
range as bracket, so the answer is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000


def _stats(long: DataFrame, probs: Sequence[float], accuracy: int, extra: dict | None = None) -> DataFrame:
    """Per column: n, min, max, approximate brackets per probability, and any extra aggregates."""
    margin = 3.0 / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    k = len(probs)
    # One summary answers all 2k probabilities.
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax"),
        F.percentile_approx("value", lows + highs, accuracy).alias("__bounds"),
        *[agg.alias(name) for name, agg in (extra or {}).items()])
    return (stats.withColumn("lows", F.slice("__bounds", 1, k))
            .withColumn("highs", F.slice("__bounds", k + 1, k)).drop("__bounds"))


def _target_rows(stats_rows, probs: Sequence[float]) -> list[tuple]:
    out = []
    for r in stats_rows:
        if not r.n:
            continue
        for i, p in enumerate(probs):
            k = max(1, math.ceil(p * r.n))
            out.append((r.column_name, i, float(p), r.n, k, r.lows[i], r.highs[i], r.vmin, r.vmax))
    return out


def _select(long: DataFrame, targets: DataFrame) -> DataFrame:
    """Exact value at position k for every target row (column_name, qi, k, lo, hi)."""
    t = F.broadcast(targets.select("column_name", "qi", "k", "lo", "hi"))
    # Targets are few (columns x probabilities), so each value meets at most a
    # handful of target rows in this broadcast join.
    joined = long.join(t, "column_name")
    v = F.col("value")
    tagged = joined.filter(v <= F.col("hi")).select(
        "column_name", "qi", "k",
        F.when(v < F.col("lo"), F.lit(None)).otherwise(v).alias("bucket_value"))
    grouped = tagged.groupBy("column_name", "qi", "k", "bucket_value").agg(F.count(F.lit(1)).alias("c"))
    below = (grouped.filter(F.col("bucket_value").isNull())
             .select("column_name", "qi", F.col("c").alias("below")))
    inside = grouped.filter(F.col("bucket_value").isNotNull())
    w = (Window.partitionBy("column_name", "qi").orderBy("bucket_value")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (inside.join(below, ["column_name", "qi"], "left")
           .withColumn("below", F.coalesce("below", F.lit(0)))
           .withColumn("pos_end", F.col("below") + F.sum("c").over(w)))
    hit = (cum.filter(F.col("pos_end") >= F.col("k"))
           .withColumn("pos_start", F.col("pos_end") - F.col("c") + 1)
           .filter(F.col("pos_start") <= F.col("k")))
    return hit.select("column_name", "qi", F.col("bucket_value").alias("quantile"))


TARGET_SCHEMA = ("column_name string, qi int, p double, n bigint, k bigint, lo double, hi double, "
                 "vmin double, vmax double")
RESULT_SCHEMA = "column_name string, qi int, quantile double"


def quantiles_with_stats(long: DataFrame, probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY,
                         extra: dict | None = None) -> tuple[list, dict]:
    """One summary pass plus one selection pass over ``(column_name, value)`` rows.

    Returns the per-column summary rows (with the ``extra`` aggregates) and a
    map ``(column_name, qi) -> exact lower quantile``. Only these small results
    reach the driver.
    """
    spark = long.sparkSession
    stats_rows = _stats(long, probs, accuracy, extra).collect()
    target_rows = _target_rows(stats_rows, probs)
    found: dict = {}
    if not target_rows:
        return stats_rows, found
    present = long.filter(F.col("value").isNotNull())
    targets = spark.createDataFrame(target_rows, TARGET_SCHEMA)
    found = {(r.column_name, r.qi): r.quantile for r in _select(present, targets).collect()}
    missed = [t for t in target_rows if (t[0], t[1]) not in found]
    if missed:
        # the column's full range as bracket: always contains the position
        wide = spark.createDataFrame([(*t[:5], t[7], t[8], t[7], t[8]) for t in missed], TARGET_SCHEMA)
        found.update({(r.column_name, r.qi): r.quantile for r in _select(present, wide).collect()})
    return stats_rows, found


def exact_lower_quantiles(long: DataFrame, probs: Sequence[float],
                          accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``(column_name, qi, quantile)`` for a long table ``(column_name, value)`` of doubles.

    ``qi`` indexes ``probs``; NULL values are ignored and columns without
    values have no rows.
    """
    _, found = quantiles_with_stats(long, probs, accuracy)
    return long.sparkSession.createDataFrame(
        [(c, qi, q) for (c, qi), q in sorted(found.items())], RESULT_SCHEMA)
