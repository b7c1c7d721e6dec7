"""Enrichment of cleaned trips: duration, speed, tip rate, time parts, buckets.

One row out per row in. Durations count clock-second boundaries; speed uses
the already rounded duration; every rounding is half away from zero on exact
decimals. Expressions only, so the whole step is a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.exprs import boundary_diff, bucketize, cents, div_half_up, micro_units

# Distance buckets (miles, upper edge exclusive) and their labels.
DISTANCE_EDGES = [2, 10]
DISTANCE_LABELS = ["courte", "moyenne", "longue"]

# Day periods by pickup hour (upper edge exclusive) and their labels.
DAY_PERIOD_EDGES = [6, 12, 18]
DAY_PERIOD_LABELS = ["nuit", "matin", "apres-midi", "soir"]

# Planned distance bands (miles, upper edge inclusive) and their labels.
BRIEF_DISTANCE_EDGES = [1, 5, 10]
BRIEF_DISTANCE_LABELS = ["Short", "Medium", "Long", "Very Long"]


def duration_hundredths(pickup: str | Column, dropoff: str | Column) -> Column:
    """Second boundaries between pickup and dropoff / 60, in hundredths of a minute, half-up."""
    secs = boundary_diff("SECOND", pickup, dropoff)
    return div_half_up(secs * F.lit(100), F.lit(60))


def speed_hundredths(distance: str | Column, minutes_h: Column) -> Column:
    """Distance * 60 / (rounded) minutes in hundredths of a mph, half-up; NULL when minutes is 0.

    With distance in millionths of a mile ``u`` and minutes in hundredths ``m``,
    speed * 100 = 6u / 10m exactly.
    """
    return div_half_up(micro_units(distance) * F.lit(6), minutes_h * F.lit(10))


def tip_hundredths(tip: str | Column, fare: str | Column) -> Column:
    """100 * tip / fare in hundredths of a percent, half-up; NULL when fare is 0."""
    return div_half_up(cents(tip) * F.lit(10000), cents(fare))


def hundredths_to_double(c: Column) -> Column:
    return c.cast("double") / F.lit(100.0)


def distance_category(distance: str | Column) -> Column:
    return bucketize(distance, DISTANCE_EDGES, DISTANCE_LABELS)


def day_period(hour: str | Column) -> Column:
    return bucketize(hour, DAY_PERIOD_EDGES, DAY_PERIOD_LABELS)


def time_parts(ts: str | Column) -> dict[str, Column]:
    t = F.col(ts) if isinstance(ts, str) else ts
    return {
        "pickup_hour": F.hour(t),
        "pickup_day": F.dayofmonth(t),
        "pickup_month": F.month(t),
        "day_of_week": F.dayname(t),
    }


def int_trip_metrics(stg: DataFrame) -> DataFrame:
    """Every staging column plus the trip metrics, as published (doubles).

    Exact arithmetic runs on longs (hundredths of a minute, millionths of a
    mile, cents) so the whole projection stays in generated code.
    """
    with_minutes = stg.withColumn("__min_h", duration_hundredths("pickup_datetime", "dropoff_datetime"))
    parts = time_parts("pickup_datetime")
    card = F.col("payment_type") == 1
    return with_minutes.select(
        *[F.col(c) for c in stg.columns],
        hundredths_to_double(F.col("__min_h")).alias("trip_duration_minutes"),
        hundredths_to_double(speed_hundredths("trip_distance", F.col("__min_h"))).alias("avg_speed_mph"),
        F.when(card, hundredths_to_double(tip_hundredths("tip_amount", "fare_amount"))).alias("tip_percentage"),
        parts["pickup_hour"].alias("pickup_hour"),
        parts["pickup_day"].alias("pickup_day"),
        parts["pickup_month"].alias("pickup_month"),
        parts["day_of_week"].alias("day_of_week"),
        distance_category("trip_distance").alias("categorie_distance"),
        day_period(F.hour("pickup_datetime")).alias("periode_journee"),
    )


MONTH_PARTITION = "pickup_ym"


def with_month_partition(trips: DataFrame) -> DataFrame:
    """Add the storage partition key: the pickup's year-month as 'YYYY-MM'."""
    p = F.col("pickup_datetime")
    return trips.withColumn(MONTH_PARTITION, F.format_string("%04d-%02d", F.year(p), F.month(p)))


def without_month_partition(table: DataFrame) -> DataFrame:
    return table.drop(MONTH_PARTITION)


def is_weekend(ts: str | Column) -> Column:
    """Saturday or Sunday (ISO weekday 6 or 7) of a wall-clock timestamp or date."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.weekday(t) >= 5


def time_period(hour: str | Column) -> Column:
    """Planned periods: 6-9 Morning Rush, 10-15 Daytime, 16-19 Evening Rush, 20-23 Evening, else Night."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return (F.when(h.between(6, 9), "Morning Rush")
            .when(h.between(10, 15), "Daytime")
            .when(h.between(16, 19), "Evening Rush")
            .when(h.between(20, 23), "Evening")
            .otherwise("Night"))


def brief_categories(trips: DataFrame) -> DataFrame:
    """Label enriched trips with the planned distance bands, periods and day type."""
    return trips.select(
        "pickup_datetime", "dropoff_datetime", "pu_location_id", "trip_distance", "total_amount",
        bucketize("trip_distance", BRIEF_DISTANCE_EDGES, BRIEF_DISTANCE_LABELS, closed_upper=True)
        .alias("distance_category"),
        time_period(F.hour("pickup_datetime")).alias("time_period"),
        F.when(is_weekend("pickup_datetime"), "Weekend").otherwise("Weekday").alias("day_type"),
    )


def speed_guard(trips: DataFrame, max_mph: float = 100) -> DataFrame:
    """Enriched trips whose speed is known and at most ``max_mph``."""
    s = F.col("avg_speed_mph")
    return trips.filter(s.isNotNull() & (s <= max_mph))
