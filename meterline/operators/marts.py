"""The three marts over enriched trips, and the zone lookup join.

Each mart is one grouped aggregation: Spark aggregates partially on every
partition before the shuffle, so a hot key (one pickup zone holding a large
share of all trips) costs no more than any other key. Sums run on exact
decimals and every average is ``sum / count`` rounded half-up, which is
deterministic and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.exprs import MICRO, cents, cents_to_decimal, long_ratio, micro_units, ratio
from meterline.functions.joins import dimension_join

# Sums are taken over longs (millionths of a mile, cents, hundredths of a
# minute): exact, cheap, and far from overflow for any realistic group (a
# group would need about 9e12 miles of trips); under ANSI mode an overflow
# would fail the job rather than return a wrong total. Each group's ratios are
# then computed once on exact decimals and rounded half-up.

def daily_sums(trips: DataFrame) -> DataFrame:
    """Per pickup date: the additive state of the daily mart (count and exact sums)."""
    return (trips.groupBy(F.to_date("pickup_datetime").alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum(micro_units("trip_distance")).alias("sum_distance_u"),
                 F.sum(cents("total_amount")).alias("sum_revenue_c"),
                 F.sum(cents("tip_amount")).alias("sum_tip_c")))


def daily_from_sums(sums: DataFrame) -> DataFrame:
    """The daily mart's columns from its additive state."""
    n = F.col("trip_count")
    return sums.select(
        "trip_date",
        n.cast("bigint").alias("trip_count"),
        long_ratio(F.col("sum_distance_u"), n * F.lit(MICRO), 2).alias("avg_distance"),
        cents_to_decimal(F.col("sum_revenue_c")).alias("total_revenue"),
        long_ratio(F.col("sum_revenue_c"), n * F.lit(100), 2).alias("avg_revenue_per_trip"),
        long_ratio(F.col("sum_tip_c"), n * F.lit(100), 2).alias("avg_tip"),
    )


def daily_summary(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, mean distance, exact revenue, mean revenue and tip."""
    return daily_from_sums(daily_sums(trips))


def hourly_patterns(trips: DataFrame) -> DataFrame:
    """Per pickup hour: trips, mean distance, mean revenue (whole) and pooled speed.

    The speed is total distance over total (rounded) minutes, a ratio of sums.
    """
    agg = (trips.groupBy("pickup_hour")
           .agg(F.count(F.lit(1)).alias("trip_count"),
                F.sum(micro_units("trip_distance")).alias("__dist_u"),
                F.sum(cents("total_amount")).alias("__rev_c"),
                F.sum(cents("trip_duration_minutes")).alias("__min_h")))
    n = F.col("trip_count")
    return agg.select(
        F.col("pickup_hour").cast("int").alias("pickup_hour"),
        n.cast("bigint").alias("trip_count"),
        long_ratio(F.col("__dist_u"), n * F.lit(MICRO), 2).alias("avg_distance"),
        long_ratio(F.col("__rev_c"), n * F.lit(100), 0).alias("avg_revenue"),
        # speed = (u / 1e6) * 60 / (h / 100) = 6u / 1e3h
        # Scaled in decimals (no long overflow), then narrowed so the quotient
        # keeps 18 decimals for an exact half-up decision.
        ratio((F.col("__dist_u").cast("decimal(20,0)") * F.lit(6)).cast("decimal(20,0)"),
              (F.col("__min_h").cast("decimal(20,0)") * F.lit(1000)).cast("decimal(20,0)"), 2).alias("avg_speed"),
    )


def zone_totals(trips: DataFrame) -> DataFrame:
    """Per pickup zone id: trips, exact distance and revenue sums."""
    return (trips.groupBy("pu_location_id")
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 F.sum(micro_units("trip_distance")).alias("__dist_u"),
                 F.sum(cents("total_amount")).alias("__rev_c")))


def zone_lookup_join(df: DataFrame, zones: DataFrame, key: str = "pu_location_id") -> DataFrame:
    """Left join adding ``borough``, ``zone`` and ``service_zone`` by zone id.

    An id missing from the lookup keeps its row with NULL names.
    """
    dim = zones.select(F.col("LocationID").cast("bigint").alias("__zone_id"),
                       F.col("Borough").alias("borough"), F.col("Zone").alias("zone"),
                       F.col("service_zone").alias("service_zone"))
    return dimension_join(df, dim, key, "__zone_id", "left")


def fact_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with the names of its pickup and dropoff zones: ``pu_borough``, ``pu_zone``, ``pu_service_zone``, and ``do_`` likewise.

    The lookup is joined twice at trip level. It must have one row per id, or
    trips would double; an id it lacks keeps its trip, with NULL names.
    """
    for side in ("pu", "do"):
        named = zone_lookup_join(trips, zones, f"{side}_location_id")
        trips = named.select(*trips.columns, *[F.col(c).alias(f"{side}_{c}") for c in ("borough", "zone", "service_zone")])
    return trips


def zone_analysis(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone id: lookup names, trips, mean distance and revenue, total revenue.

    Aggregates first and joins the (id-unique) lookup afterwards, so the join
    sees one row per zone instead of one per trip.
    """
    totals = zone_totals(trips)
    n = F.col("total_trips")
    named = zone_lookup_join(totals, zones)
    return named.select(
        F.col("pu_location_id").cast("bigint").alias("pu_location_id"),
        "borough", "zone", "service_zone",
        n.cast("bigint").alias("total_trips"),
        long_ratio(F.col("__dist_u"), n * F.lit(MICRO), 2).alias("avg_distance"),
        long_ratio(F.col("__rev_c"), n * F.lit(100), 2).alias("avg_revenue"),
        long_ratio(F.col("__rev_c"), F.lit(100), 2).alias("total_revenue"),
    )
