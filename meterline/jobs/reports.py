"""Report jobs over enriched trips and the marts, taking ``(spark, tables_dir)``.

Reports on a mart read it as published, as long as it is up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.jobs.trips import enriched, stored_mart
from meterline.operators import reports
from meterline.plans import layers
from meterline.session import warehouse_root
from meterline.sources.sinks import materialize_table, read_published
from meterline.sources.tables import read_raw_trips, read_table, read_zones


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_mart(spark, tables_dir, "daily_summary")


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_mart(spark, tables_dir, "zone_analysis")


def cleaning_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cleaning_yield(read_raw_trips(spark, tables_dir))


def global_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.global_kpis(enriched(spark, tables_dir))


def top_zones_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_zones_by_revenue(_zones(spark, tables_dir))


def borough_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_rollup(_zones(spark, tables_dir))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_hours(stored_mart(spark, tables_dir, "hourly_patterns"))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_profile(_daily(spark, tables_dir))


def busiest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.record_days(_daily(spark, tables_dir), 3, busiest=True)


def quietest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.record_days(_daily(spark, tables_dir), 3, busiest=False)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_trend(_daily(spark, tables_dir))


def distance_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distance_mix(enriched(spark, tables_dir))


def day_period_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.day_period_mix(enriched(spark, tables_dir))


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_mix(enriched(spark, tables_dir))


def yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_growth(_daily(spark, tables_dir))


def weekend_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekend_split(enriched(spark, tables_dir))


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_activity(_daily(spark, tables_dir))


def unknown_zone_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unknown_zone_share(_zones(spark, tables_dir))


def brief_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    from meterline.operators.enrich import brief_categories as label
    return label(enriched(spark, tables_dir))


def speed_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    from meterline.operators.enrich import speed_guard as guard
    return guard(enriched(spark, tables_dir))


def od_flows_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.od_flows_by_zone(enriched(spark, tables_dir), read_zones(spark, tables_dir))


def od_flows_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.od_flows_by_borough(enriched(spark, tables_dir), read_zones(spark, tables_dir))


def od_flows_by_service_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.od_flows_by_service_zone(enriched(spark, tables_dir), read_zones(spark, tables_dir))


def analysis_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All figures of the analysis in one table, which is written beside the marts.

    They come from the enriched trips and marts as published under ``root``, by
    default this folder's own place; the raw trips are only counted.
    """
    root = root or warehouse_root(spark, tables_dir)
    stored = {layer: read_published(spark, root, *place) for layer, place in layers.PUBLISHED.items()}
    if missing := [layer for layer, table in stored.items() if table is None]:
        raise FileNotFoundError(f"not published under {root}: {', '.join(missing)}")
    rows = layers.records(spark, root)["int"].get("rows")
    trips = stored["int"]
    report = reports.analysis_report(read_table(spark, tables_dir, "taxi_trips"), trips, trips.count() if rows is None else rows,
                                     stored["daily_summary"], stored["hourly_patterns"], stored["zone_analysis"])
    return materialize_table(report.coalesce(1), root, "final", "analysis_report")[0]
