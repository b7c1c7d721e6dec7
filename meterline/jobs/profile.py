"""Profiling jobs over the raw trip table as loaded, taking ``(spark, tables_dir)``.

Profiles read ``taxi_trips`` with its stored column types (no cleaning, no
casts), as the raw layer holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import profile, summaries
from meterline.session import warehouse_root
from meterline.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_trips")


def rows_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.rows_per_source(_raw(spark, tables_dir))


def raw_trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.raw_trip_metrics(_raw(spark, tables_dir))


def anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.anomaly_counts(_raw(spark, tables_dir))


def billing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.billing_reconciliation(_raw(spark, tables_dir))


def gap_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.gap_attribution(_raw(spark, tables_dir))


def gap_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.gap_distribution(_raw(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_rows(_raw(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_groups(_raw(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_profile(_raw(spark, tables_dir))


def filter_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.filter_survival(_raw(spark, tables_dir), profile.brief_rules())


def filter_survival_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.filter_survival(_raw(spark, tables_dir), profile.control_rules())


def value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_distribution(_raw(spark, tables_dir))


def top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_pickup_zones(_raw(spark, tables_dir))


def temporal_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.temporal_volume(_raw(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(_raw(spark, tables_dir), exact_quartiles=True)


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From stored summaries of each load; only files that came since the last run are read in full."""
    return summaries.describe_summaries(summaries.refresh_summaries(_raw(spark, tables_dir), warehouse_root(spark, tables_dir)))


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.histogram(_raw(spark, tables_dir), profile.DEFAULT_HISTOGRAMS)
