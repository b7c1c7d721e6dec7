"""Numeric summaries of the raw trips that are kept and merged, so that new files alone are read.

Each load of a source file has one small row per column: its counts, moments, extremes
and a quantile sketch. A summary of the whole table merges these rows. A load is known
by its file, its time and its number of rows; when any of these changes, or rows
are taken out, it is summarized anew and the old row goes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.profile import QUARTILES, raw_trip_metrics
from meterline.schemas import DESCRIBED_COLUMNS
from meterline.sources.sinks import materialize_table, read_published

LOAD = ["source_file", "loaded_at", "load_rows"]
# Ranks are off by 0.5 % at most in 99 of 100 cases, and all but never by 1 %.
SKETCH_SIZE = 1000


def loads(trips: DataFrame) -> DataFrame:
    """The loads that the table holds; reads two of its columns."""
    return trips.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("load_rows"))


def summarize_loads(trips: DataFrame, cols: Sequence[str] = tuple(DESCRIBED_COLUMNS)) -> DataFrame:
    """A row per load and column: n, nulls, mean, squares (of deviations, summed), low, high, sketch."""
    def summary(name: str):
        v = F.col(name).cast("double")
        return F.struct(F.lit(name).alias("column_name"), F.count(v).alias("n"), F.count_if(v.isNull()).alias("nulls"), F.avg(v).alias("mean"),
                        (F.var_pop(v) * F.count(v)).alias("squares"), F.min(v).alias("low"), F.max(v).alias("high"),
                        F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE)).alias("sketch"))

    rows = raw_trip_metrics(trips).groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("load_rows"), F.array(*map(summary, cols)).alias("columns"))
    return rows.select(*LOAD, F.inline("columns"))


def same_load(a: DataFrame, b: DataFrame):
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in LOAD])


def refresh_summaries(trips: DataFrame, root: str) -> DataFrame:
    """The summaries of all loads, published under `root`; only loads without one are read in full."""
    spark = trips.sparkSession
    known = read_published(spark, root, "profile", "numeric_summaries")
    if known is None:
        return materialize_table(summarize_loads(trips), root, "profile", "numeric_summaries")[0]
    held, done = loads(trips), known.select(*LOAD).distinct()
    # One row for each load whose state differs, whichever side has it.
    new = held.join(done, same_load(held, done), "left_anti").withColumn("loaded_at", F.col("loaded_at").cast("string")).collect()
    if not new and done.join(held, same_load(done, held), "left_anti").isEmpty():
        return known
    kept = known.join(held, same_load(known, held), "left_semi")
    if new:
        # A condition on the file's name and time, which the scan can use to skip all other files.
        wanted = [F.col("source_file").eqNullSafe(F.lit(r.source_file)) & F.col("loaded_at").eqNullSafe(F.lit(r.loaded_at).cast(trips.schema["loaded_at"].dataType)) for r in new]
        kept = kept.unionByName(summarize_loads(trips.where(reduce(lambda a, b: a | b, wanted))))
    return materialize_table(kept, root, "profile", "numeric_summaries")[0]


def describe_summaries(summaries: DataFrame, cols: Sequence[str] = tuple(DESCRIBED_COLUMNS)) -> DataFrame:
    """Count, NULLs, mean, sample std, min, approximate lower quartiles and max per column, from merged summaries."""
    means = summaries.groupBy("column_name").agg((F.sum(F.col("n") * F.col("mean")) / F.nullif(F.sum("n"), F.lit(0))).alias("total_mean"))
    n = F.sum("n")
    squares = F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("total_mean"), F.lit(2)))
    merged = (summaries.join(F.broadcast(means), "column_name").groupBy("column_name").agg(  # `means` has a row per column
        n.alias("count"), F.sum("nulls").alias("null_count"), F.first("total_mean").alias("mean"), F.when(n > 1, F.sqrt(squares / (n - 1))).alias("std"),
        F.min("low").alias("min"), F.max("high").alias("max"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    quartiles = [F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(f"q{round(100 * p)}") for p in QUARTILES]
    names = summaries.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "place int, column_name string")
    return (names.join(merged, "column_name", "left").orderBy("place")
            .select("column_name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("count", "null_count")], "mean", "std", "min", *quartiles, "max"))
