"""Incremental enrichment: append only rows loaded after the newest load already enriched.

The enriched table is append-only: the job reads the greatest ``loaded_at``
already present (one small aggregate), keeps the staging rows loaded later,
enriches them and appends them. Existing files are never rewritten. The marts
are not appended to (that would double-count); they are rebuilt in full from
the enriched table afterwards with :func:`rebuild_marts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import enrich, marts
from meterline.operators.staging import ntz_literal
from meterline.sources.sinks import list_children, materialize_table, partitions_kept_open, path_exists


def newest_load(table: DataFrame):
    """Greatest ``loaded_at`` of a table (None when it is empty)."""
    return table.agg(F.max("loaded_at").alias("m")).first()["m"]


def is_month_partitioned(spark: SparkSession, table_dir: str) -> bool:
    prefix = f"{enrich.MONTH_PARTITION}="
    return any(name.startswith(prefix) for name in list_children(spark, table_dir))


def incremental_metrics(stg: DataFrame, table_dir: str) -> DataFrame:
    """Append the enrichment of staging rows newer than the table's newest load; return the table.

    A table laid out by pickup month gets its new rows appended into their
    month partitions; a flat table stays flat.
    """
    spark = stg.sparkSession
    exists = path_exists(spark, table_dir)
    newest = newest_load(spark.read.parquet(table_dir)) if exists else None
    fresh = enrich.int_trip_metrics(
        stg if newest is None else stg.filter(F.col("loaded_at") > ntz_literal(newest)))
    if exists and is_month_partitioned(spark, table_dir):
        with partitions_kept_open(spark):
            enrich.with_month_partition(fresh).write.mode("append").partitionBy(enrich.MONTH_PARTITION).parquet(table_dir)
    else:
        fresh.write.mode("append").parquet(table_dir)
    return enrich.without_month_partition(spark.read.parquet(table_dir))


def rebuild_marts(enriched: DataFrame, zones: DataFrame, root: str, record: dict | None = None) -> dict[str, DataFrame]:
    """Rebuild the three marts in full from the enriched table; `record` is kept with each version."""
    built = {}
    for name, df in (("daily_summary", marts.daily_summary(enriched)),
                     ("hourly_patterns", marts.hourly_patterns(enriched)),
                     ("zone_analysis", marts.zone_analysis(enriched, zones))):
        built[name], _ = materialize_table(df, root, "final", name, record=record)
    return built


MART_ROWS = {"trip_count": ("trip_count", "total_trips"), "avg_distance": ("avg_distance",), "avg_revenue": ("avg_revenue", "avg_revenue_per_trip"),
             "total_revenue": ("total_revenue",), "avg_tip": ("avg_tip",), "avg_speed": ("avg_speed",)}


def mart_rows(built: dict[str, DataFrame]) -> DataFrame:
    """The rows of the three marts under common columns, each with its mart's name and its key as text."""
    types = {"trip_count": "bigint", "total_revenue": "decimal(22,2)"}
    parts = []
    for (name, df), key in zip(built.items(), ("trip_date", "pickup_hour", "pu_location_id")):
        given = {c: next((n for n in names if n in df.columns), None) for c, names in MART_ROWS.items()}
        text = {c: c if c in df.columns else None for c in ("borough", "zone", "service_zone")}
        parts.append(df.select(F.lit(name).alias("mart"), F.col(key).cast("string").alias("grain"),
                               *[(F.col(n) if n else F.lit(None)).cast("string").alias(c) for c, n in text.items()],
                               *[(F.col(n) if n else F.lit(None)).cast(types.get(c, "double")).alias(c) for c, n in given.items()]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
