"""Monitoring jobs over the warehouse logs and the raw table, taking ``(spark, tables_dir)``.

``tables_dir`` holds ``warehouse_metering``, ``query_log``, ``storage_daily``
and, for load monitoring, ``taxi_trips`` and ``taxi_zones``. The reporting
clock defaults to :data:`REPORT_AS_OF`; pass ``as_of`` to report at another
instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterline.jobs.trips import enriched, source_state
from meterline.operators import monitoring
from meterline.plans import layers
from meterline.session import warehouse_root
from meterline.sources.tables import read_table

# Default reporting instant of the monitoring jobs (wall clock, no zone).
REPORT_AS_OF = dt.datetime(2025, 12, 20, 12, 0, 0)


def credits_daily(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return monitoring.credits_daily(read_table(spark, tables_dir, "warehouse_metering"), as_of, 30)


def credits_daily_total(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return monitoring.credits_daily(read_table(spark, tables_dir, "warehouse_metering"), as_of, 30,
                                    per_warehouse=False)


def cost_month(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return monitoring.cost_month(read_table(spark, tables_dir, "warehouse_metering"), as_of)


def credits_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.credits_by_user(read_table(spark, tables_dir, "query_log"), read_table(spark, tables_dir, "warehouse_metering"))


def queries_health(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return monitoring.queries_health(read_table(spark, tables_dir, "query_log"), as_of, 7)


def top_queries_by_duration(spark: SparkSession, tables_dir: str,
                            as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return monitoring.top_queries(read_table(spark, tables_dir, "query_log"), as_of, 7, 10, "duration")


def top_queries_by_credits(spark: SparkSession, tables_dir: str,
                           as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return monitoring.top_queries(read_table(spark, tables_dir, "query_log"), as_of, 7, 10, "credits")


def failed_queries(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return monitoring.failed_queries(read_table(spark, tables_dir, "query_log"), as_of, 7)


def storage_usage(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return monitoring.storage_usage(read_table(spark, tables_dir, "storage_daily"), as_of, 30)


def quota_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.quota_status(read_table(spark, tables_dir, "warehouse_metering"), 100)


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.load_history(read_table(spark, tables_dir, "taxi_trips"))


def load_freshness(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Freshness of the raw load and row counts of every layer built from it.

    The counts come from what the published layers recorded, if all are up to date;
    else they are taken from the trips.
    """
    raw, state = read_table(spark, tables_dir, "taxi_trips"), source_state(spark, tables_dir)
    stored = layers.records(spark, warehouse_root(spark, tables_dir))
    if all(record.items() >= state.items() for record in stored.values()):
        return monitoring.freshness_from_counts(raw, {name: record["rows"] for name, record in stored.items()}, as_of)
    return monitoring.freshness_report(raw, enriched(spark, tables_dir), as_of)


def stale_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stored tables against the raw trips; ``root`` is where they are published, by default this folder's own place."""
    return monitoring.stale_tables(read_table(spark, tables_dir, "taxi_trips"), layers.records(spark, root or warehouse_root(spark, tables_dir)))
