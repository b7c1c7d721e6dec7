"""Declarative data-quality checks.

Single checks (``check_*``) return the violating rows or values; an empty
result means the check passes. NULL passes every check except ``not_null``.

The suite evaluates many checks at once: all row-level checks of one table
(``not_null``, ``accepted_range``, ``expression``) and its ``accepted_values``
checks are fused into a single aggregation, so each table is scanned once;
``unique`` needs one grouped count and ``relationships`` one anti join against
a parent that is broadcast only when proven small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.exprs import passes
from meterline.functions.labels import (
    ACCEPTED_PAYMENT_TYPES, ACCEPTED_RATE_CODES, ACCEPTED_SERVICE_ZONES, ACCEPTED_VENDORS,
)
from meterline.sources.sinks import content_counts, write_measured

ERROR = "error"
WARN = "warn"

# Single checks ---------------------------------------------------------------

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values present more than once, with their counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).count()
            .filter(F.col("count") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[Any]) -> DataFrame:
    """Distinct non-NULL values outside the list, with their counts."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~c.isin(list(values))).groupBy(col).count()


def range_predicate(c: Column, min_value=None, max_value=None,
                    min_inclusive: bool = True, max_inclusive: bool = True) -> Column:
    cond = F.lit(True)
    if min_value is not None:
        cond = cond & ((c >= F.lit(min_value)) if min_inclusive else (c > F.lit(min_value)))
    if max_value is not None:
        cond = cond & ((c <= F.lit(max_value)) if max_inclusive else (c < F.lit(max_value)))
    return cond


def check_accepted_range(df: DataFrame, col: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside the bounds; either bound may be omitted."""
    inside = range_predicate(F.col(col), min_value, max_value, inclusive, inclusive)
    return df.filter(~inside)


def check_expression(df: DataFrame, expression: str | Column) -> DataFrame:
    """Rows where the predicate is false."""
    pred = F.expr(expression) if isinstance(expression, str) else expression
    return df.filter(~pred)


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field_name).cast("bigint").alias("__parent_key")).distinct()
    present = child.filter(F.col(col).isNotNull())
    return present.join(keys, present[col].cast("bigint") == keys["__parent_key"], "left_anti")


def values_outside(df: DataFrame, accepted: Mapping[str, Sequence[Any]]) -> DataFrame:
    """Per column and non-NULL value outside its accepted list: ``(column_name, value, row_count)``.

    All columns are handled in one pass: values are unpivoted, filtered and
    counted with a single grouped aggregation.
    """
    names = list(accepted)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("bigint").alias("value")) for n in names
    ])).alias("kv")).select("kv.*")
    bad = None
    for n in names:
        cond = (F.col("column_name") == n) & ~F.col("value").isin(list(accepted[n]))
        bad = cond if bad is None else bad | cond
    return (long.filter(F.col("value").isNotNull() & bad)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))


# The suite --------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """One declared check on one column of one table."""

    table: str
    column: str
    kind: str
    severity: str = ERROR
    values: tuple = ()
    min_value: Any = None
    max_value: Any = None
    min_inclusive: bool = True
    max_inclusive: bool = True
    expression: str | None = None
    parent: str | None = None
    parent_field: str | None = None
    extra: dict = field(default_factory=dict, compare=False)


def _row_violation(check: Check) -> Column | None:
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_range":
        inside = range_predicate(c, check.min_value, check.max_value,
                                 check.min_inclusive, check.max_inclusive)
        return F.coalesce(~inside, F.lit(False))
    if check.kind == "expression":
        return F.coalesce(~F.expr(check.expression), F.lit(False))
    return None


def _rows(pairs: list[tuple[Check, Column]]) -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(ch.table).alias("table_name"), F.lit(ch.column).alias("column_name"),
                 F.lit(ch.kind).alias("check_kind"), failures.cast("bigint").alias("failures"),
                 F.lit(ch.severity).alias("severity"))
        for ch, failures in pairs]))


def _outside(check: Check) -> Column:
    """Whether a row's value is missing from the check's list."""
    c = F.col(check.column)
    return c.isNotNull() & ~c.isin(list(check.values))


def write_checked(df: DataFrame, path: str, checks: Sequence[Check], partition_by: list[str] | None = None) -> tuple[dict, dict[Check, int]]:
    """Write a table and run its checks in the same pass, as far as single rows decide them.

    Returns the table's rows and trips, and the failures of the checks that are
    thereby settled. A value list is settled if no row breaks it; otherwise the
    distinct offending values remain to be counted.
    """
    failing = {ch: _outside(ch) if ch.kind == "accepted_values" else _row_violation(ch) for ch in checks}
    counted = {ch: F.count_if(rows) for ch, rows in failing.items() if rows is not None}
    seen = write_measured(df, path, {**content_counts(df), **{f"check_{k}": c for k, c in enumerate(counted.values())}}, partition_by)
    failures = {ch: seen[f"check_{k}"] for k, ch in enumerate(counted)}
    return {name: seen[name] for name in ("rows", "trips")}, {ch: n for ch, n in failures.items() if not n or ch.kind != "accepted_values"}


def evaluate_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check],
                    count_rows: bool = False, known: Mapping[Check, int] | None = None) -> DataFrame:
    """Run the checks; one row per check: table, column, kind, failures, status.

    ``failures`` counts failing rows, or distinct offending values for
    ``unique`` and ``accepted_values``. ``status`` is ``pass`` or the check's
    severity (``warn`` / ``error``). With ``count_rows`` each table also gets a
    ``row_count`` row (its size in ``failures``), taken in the same fused pass.
    Checks in ``known`` are not run again; it holds their failures.
    """
    known = known or {}
    parts: list[DataFrame] = []
    order = {ch: i for i, ch in enumerate(checks)}
    by_table: dict[str, list[Check]] = {}
    for ch in checks:
        by_table.setdefault(ch.table, []).append(ch)
    for table, table_checks in by_table.items():
        df = tables[table]
        fused: list[tuple[Check, Column]] = []
        if count_rows:
            fused.append((Check(table, "*", "row_count", severity="info"), F.count(F.lit(1))))
        counted = [(*(getattr(ch, name) for name in ("table", "column", "kind")), known[ch], ch.severity) for ch in table_checks if ch in known]
        if counted:
            parts.append(df.sparkSession.createDataFrame(counted, "table_name string, column_name string, check_kind string, failures long, severity string"))
        table_checks = [ch for ch in table_checks if ch not in known]
        for ch in table_checks:
            viol = _row_violation(ch)
            if viol is not None:
                fused.append((ch, F.count_if(viol)))
            elif ch.kind == "accepted_values":
                fused.append((ch, F.count_distinct(F.when(_outside(ch), F.col(ch.column)))))
        if fused:
            aggs = [f.alias(f"c{i}") for i, (_, f) in enumerate(fused)]
            one = df.agg(*aggs)
            pairs = [(ch, F.col(f"c{i}")) for i, (ch, _) in enumerate(fused)]
            parts.append(one.select(_rows(pairs).alias("r")).select("r.*"))
        for ch in table_checks:
            if ch.kind == "unique":
                n = check_unique(df, ch.column).agg(F.count(F.lit(1)).alias("n"))
                parts.append(n.select(_rows([(ch, F.col("n"))]).alias("r")).select("r.*"))
            elif ch.kind == "relationships":
                orphans = check_relationships(df, ch.column, tables[ch.parent], ch.parent_field)
                n = orphans.agg(F.count(F.lit(1)).alias("n"))
                parts.append(n.select(_rows([(ch, F.col("n"))]).alias("r")).select("r.*"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    order_map = F.create_map(*[x for ch, i in order.items()
                               for x in (F.lit(f"{ch.table}|{ch.column}|{ch.kind}"), F.lit(i))])
    key = F.concat_ws("|", "table_name", "column_name", "check_kind")
    status = (F.when(F.col("check_kind") == "row_count", F.lit("info"))
              .when(F.col("failures") > 0, F.col("severity")).otherwise(F.lit("pass")))
    return (result.withColumn("__ord", F.coalesce(order_map[key], F.lit(-1)))
            .select("table_name", "column_name", "check_kind", "failures", status.alias("status"), "__ord"))


def default_checks() -> list[Check]:
    """The 41 checks declared for the trip build, by table in build order."""
    c: list[Check] = []
    for col in ["tpep_pickup_datetime", "PULocationID", "DOLocationID"]:
        c.append(Check("raw", col, "not_null"))
    c += [Check("zones", "LocationID", "unique"), Check("zones", "LocationID", "not_null")]
    for col in ["pickup_datetime", "pu_location_id", "do_location_id", "fare_amount", "total_amount"]:
        c.append(Check("stg", col, "not_null"))
    for col in ["fare_amount", "total_amount", "trip_distance"]:
        c.append(Check("stg", col, "expression", expression=f"{col} >= 0"))
    c.append(Check("stg", "dropoff_datetime", "expression", expression="dropoff_datetime > pickup_datetime"))
    c.append(Check("stg", "payment_type", "accepted_values", values=tuple(ACCEPTED_PAYMENT_TYPES)))
    c.append(Check("stg", "rate_code_id", "accepted_values", values=tuple(ACCEPTED_RATE_CODES)))
    c.append(Check("stg", "vendor_id", "accepted_values", values=tuple(ACCEPTED_VENDORS)))
    c.append(Check("int", "trip_duration_minutes", "accepted_range", min_value=0, min_inclusive=False))
    c.append(Check("int", "avg_speed_mph", "accepted_range", severity=WARN, min_value=0, max_value=100))
    c.append(Check("int", "tip_percentage", "accepted_range", min_value=0))
    c += [Check("daily_summary", "trip_date", "unique"), Check("daily_summary", "trip_date", "not_null"),
          Check("daily_summary", "avg_revenue_per_trip", "accepted_range", min_value=0, min_inclusive=False)]
    c += [Check("hourly_patterns", "pickup_hour", "unique"), Check("hourly_patterns", "pickup_hour", "not_null"),
          Check("hourly_patterns", "pickup_hour", "accepted_range", min_value=0, max_value=23)]
    for col in ["pu_location_id", "borough", "zone", "service_zone", "total_trips", "avg_distance",
                "avg_revenue", "total_revenue"]:
        c.append(Check("zone_analysis", col, "not_null"))
    c.append(Check("zone_analysis", "pu_location_id", "unique"))
    c.append(Check("zone_analysis", "pu_location_id", "relationships", severity=WARN,
                   parent="zones", parent_field="LocationID"))
    c.append(Check("zone_analysis", "service_zone", "accepted_values", values=tuple(ACCEPTED_SERVICE_ZONES)))
    c.append(Check("zone_analysis", "total_trips", "expression", expression="total_trips > 0"))
    for col in ["avg_distance", "avg_revenue", "total_revenue"]:
        c.append(Check("zone_analysis", col, "expression", expression=f"{col} >= 0"))
    return c


LAYER_TABLES = ["raw", "zones", "stg", "int", "daily_summary", "hourly_patterns", "zone_analysis"]


def quality_suite(tables: Mapping[str, DataFrame], checks: Sequence[Check] | None = None, known: Mapping[Check, int] | None = None) -> DataFrame:
    """Run the declared checks (default: the trip build's 41) over the given tables, but for those whose failures are known."""
    checks = list(checks) if checks is not None else default_checks()
    present = [ch for ch in checks if ch.table in tables and (ch.parent is None or ch.parent in tables)]
    return (evaluate_checks(tables, present, known=known).orderBy("__ord").drop("__ord"))
