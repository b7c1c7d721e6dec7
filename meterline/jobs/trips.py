"""Jobs over the trip tables: staging, enrichment, marts and their checks.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``taxi_trips.parquet`` (the raw layer) and ``taxi_zones.parquet`` (the zone
lookup), and returns a DataFrame. Jobs that publish a table write a new version
under the session's work folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.labels import ACCEPTED_PAYMENT_TYPES, ACCEPTED_RATE_CODES, ACCEPTED_VENDORS
from meterline.operators import enrich, marts, quality, staging
from meterline.plans import layers
from meterline.session import warehouse_root
from meterline.sources.sinks import materialize_table, materialize_view
from meterline.sources.tables import conform_raw, read_raw_trips, read_table, read_zones

STAGING_VIEW = "stg_yellow_taxi_trips"


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Amounts are rounded to cents before the rules apply. These wider limits on
    # the stored amounts drop no row that the rules keep, and reach the scan.
    stored = read_table(spark, tables_dir, "taxi_trips").where("fare_amount > 0 and total_amount > 0 and tip_amount >= -0.005")
    return staging.stg_trips(conform_raw(stored))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.int_trip_metrics(cleaned(spark, tables_dir))


def staging_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips, published as a view that is recomputed on every read."""
    return materialize_view(cleaned(spark, tables_dir), STAGING_VIEW)


def source_state(spark: SparkSession, tables_dir: str) -> dict:
    return layers.source_state(read_table(spark, tables_dir, "taxi_trips"), read_zones(spark, tables_dir))


def published(spark: SparkSession, tables_dir: str, layer: str, table: DataFrame) -> DataFrame:
    return layers.publish_layer(layer, table, warehouse_root(spark, tables_dir), source_state(spark, tables_dir))


def enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched trips, rebuilt in full as a new table version partitioned by pickup month."""
    return published(spark, tables_dir, "int", enriched(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart, rebuilt in full."""
    return published(spark, tables_dir, "daily_summary", marts.daily_summary(enriched(spark, tables_dir)))


def hourly_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly mart, rebuilt in full."""
    return published(spark, tables_dir, "hourly_patterns", marts.hourly_patterns(enriched(spark, tables_dir)))


def zone_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone mart, rebuilt in full."""
    return published(spark, tables_dir, "zone_analysis", marts.zone_analysis(enriched(spark, tables_dir), read_zones(spark, tables_dir)))


def stored_mart(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A mart as published, if trips and zones are still those it was built from; else computed from the trips."""
    stored = layers.stored_layer(spark, warehouse_root(spark, tables_dir), name, source_state(spark, tables_dir))
    if stored is not None:
        return stored
    trips = enriched(spark, tables_dir)
    return marts.zone_analysis(trips, read_zones(spark, tables_dir)) if name == "zone_analysis" else getattr(marts, name)(trips)


def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched trips with the names of both their zones, published beside the marts."""
    facts = marts.fact_trips(enriched(spark, tables_dir), read_zones(spark, tables_dir))
    table, _ = materialize_table(enrich.with_month_partition(facts), warehouse_root(spark, tables_dir), "final", "fact_trips",
                                 partition_by=[enrich.MONTH_PARTITION])
    return enrich.without_month_partition(table)


def rejected_trips_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips staging drops, with their failed rules, written beside staging."""
    rejected = staging.rejected_trips(read_raw_trips(spark, tables_dir))
    table, _ = materialize_table(rejected, warehouse_root(spark, tables_dir), "staging", "rejected_trips")
    return table


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.rejection_reasons(read_raw_trips(spark, tables_dir))


def staging_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes outside the accepted lists in cleaned trips, with their row counts."""
    stg = cleaned(spark, tables_dir)
    return quality.values_outside(stg, {
        "payment_type": ACCEPTED_PAYMENT_TYPES,
        "rate_code_id": ACCEPTED_RATE_CODES,
        "vendor_id": ACCEPTED_VENDORS,
    })


def orphan_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-mart ids the lookup lacks, with their trip counts."""
    zones = read_zones(spark, tables_dir)
    mart = marts.zone_analysis(enriched(spark, tables_dir), zones)
    orphans = quality.check_relationships(mart, "pu_location_id", zones, "LocationID")
    return orphans.select(F.col("pu_location_id").cast("bigint"), F.col("total_trips").cast("bigint"))
