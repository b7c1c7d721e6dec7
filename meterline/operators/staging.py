"""Staging: drop impossible trips, impute passengers, rename and decode codes.

The cleaning rules are plain data (name -> "row passes" predicate) so that the
same definitions drive the staging filter, the quarantine of rejected rows and
the per-rule rejection counts. Staging is one filter and one projection: no
shuffle, and the period filter on the pickup time reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import labels
from meterline.functions.exprs import boundary_diff, count_where, decode, passes, pct
from meterline.schemas import RAW_SCHEMA, STAGING_RENAMES

PERIOD_START = dt.datetime(2024, 1, 1)
PERIOD_END = dt.datetime(2026, 1, 1)
MAX_DURATION_MINUTES = 300
MAX_DISTANCE = 100


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal (no zone conversion)."""
    return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S.%f}'")


_ntz = ntz_literal


def staging_rules(start: dt.datetime = PERIOD_START, end: dt.datetime = PERIOD_END,
                  max_minutes: int = MAX_DURATION_MINUTES,
                  max_distance: float = MAX_DISTANCE) -> dict[str, Column]:
    """The cleaning rules on raw columns, in reporting order.

    Each value is true when the row passes; a NULL input fails the rule, except
    for the rate code, where NULL is an accepted value.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    rate = F.col("RatecodeID")
    return {
        "fare_not_positive": F.col("fare_amount") > 0,
        "total_not_positive": F.col("total_amount") > 0,
        "tip_negative": F.col("tip_amount") >= 0,
        "distance_out_of_range": (F.col("trip_distance") > 0) & (F.col("trip_distance") < max_distance),
        "not_chronological": pickup < dropoff,
        "over_300_minutes": boundary_diff("MINUTE", pickup, dropoff) <= max_minutes,
        "bad_rate_code": rate.isNull() | rate.between(1, 6) | (rate == 99),
        "pu_zone_null": F.col("PULocationID").isNotNull(),
        "do_zone_null": F.col("DOLocationID").isNotNull(),
        "outside_period": (pickup >= _ntz(start)) & (pickup < _ntz(end)),
    }


def keep_all(rules: Mapping[str, Column]) -> Column:
    """Conjunction of the rules, for use as a filter.

    A filter already drops rows whose condition is NULL, so the rules are
    combined as they are; left unwrapped, the simple comparisons among them
    (pickup period, distance range, non-NULL zone ids) reach the Parquet scan
    as pushed filters and skip row groups.
    """
    cond = None
    for rule in rules.values():
        cond = rule if cond is None else cond & rule
    return cond if cond is not None else F.lit(True)


# Single-rule filters, usable on their own.

def filter_amounts(raw: DataFrame) -> DataFrame:
    r = staging_rules()
    return raw.filter(r["fare_not_positive"] & r["total_not_positive"] & r["tip_negative"])


def filter_distance(raw: DataFrame, lo: float = 0, hi: float = MAX_DISTANCE) -> DataFrame:
    d = F.col("trip_distance")
    return raw.filter((d > lo) & (d < hi))


def filter_chronology(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("tpep_pickup_datetime") < F.col("tpep_dropoff_datetime"))


def filter_max_duration(raw: DataFrame, minutes: int = MAX_DURATION_MINUTES) -> DataFrame:
    return raw.filter(boundary_diff("MINUTE", "tpep_pickup_datetime", "tpep_dropoff_datetime") <= minutes)


def filter_rate_code(raw: DataFrame) -> DataFrame:
    return raw.filter(staging_rules()["bad_rate_code"])


def filter_locations_present(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())


def filter_period(raw: DataFrame, start: dt.datetime = PERIOD_START,
                  end: dt.datetime = PERIOD_END) -> DataFrame:
    p = F.col("tpep_pickup_datetime")
    return raw.filter((p >= _ntz(start)) & (p < _ntz(end)))


def impute_passenger_count(c: Column, default: int = 1) -> Column:
    """NULL or 0 passengers become ``default``; anything else is kept."""
    return F.when(c.isNull() | (c == 0), F.lit(default)).otherwise(c).cast("bigint")


def rename_and_decode(raw: DataFrame) -> DataFrame:
    """Project raw columns to staging names, impute passengers and decode codes."""
    cols = []
    for field in RAW_SCHEMA.fields:
        name = field.name
        c = F.col(name)
        if name == "passenger_count":
            c = impute_passenger_count(c)
        cols.append(c.alias(STAGING_RENAMES.get(name, name)))
    cols += [
        decode("VendorID", labels.VENDOR_LABELS, labels.VENDOR_DEFAULT).alias("vendor_libelle"),
        decode("RatecodeID", labels.RATE_CODE_LABELS, labels.RATE_CODE_DEFAULT).alias("rate_code_libelle"),
        decode("payment_type", labels.PAYMENT_LABELS, labels.PAYMENT_DEFAULT).alias("payment_libelle"),
    ]
    return raw.select(*cols)


def stg_trips(raw: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Cleaned trips: raw rows passing every rule, renamed and decoded.

    Repeated rows stay. Input must have the raw schema (see ``conform_raw``).
    """
    rules = rules if rules is not None else staging_rules()
    return rename_and_decode(raw.filter(keep_all(rules)))


def rejected_trips(raw: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Raw rows failing at least one rule, with the ordered names of the failed rules.

    Together with :func:`stg_trips` it partitions the raw rows exactly.
    """
    rules = rules if rules is not None else staging_rules()
    failed = F.filter(
        F.array(*[F.when(~passes(rule), F.lit(name)) for name, rule in rules.items()]),
        lambda x: x.isNotNull())
    return raw.filter(~passes(keep_all(rules))).withColumn("reasons", failed)


def rejection_reasons(raw: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows failing each rule (one row per rule, zero included) and share of all rows.

    One fused aggregation over the raw rows, then a small unpivot.
    """
    rules = rules if rules is not None else staging_rules()
    names = list(rules)
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [count_where(~passes(rule)).alias(f"r{i}") for i, rule in enumerate(rules.values())]
    counts = raw.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("failed_rows"), F.lit(i).alias("ord"))
        for i, name in enumerate(names)]))
    return (counts.select(F.col("__total"), stack.alias("s"))
            .select(F.col("s.rule").alias("rule"), F.col("s.failed_rows").cast("bigint").alias("failed_rows"),
                    pct(F.col("s.failed_rows"), F.col("__total")).alias("share_pct")))
