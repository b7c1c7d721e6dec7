"""Monitoring of the warehouse and of the load, over caller-supplied log tables.

The clock is always an explicit ``as_of`` argument, so results are repeatable.
"Last N days" means ``start_time > as_of - N days`` with no upper bound.
Every query is a filter plus one (partially aggregated) grouping; the only
window, in :func:`quota_status`, is partitioned by month over daily rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.exprs import boundary_diff, div_half_up, pct
from meterline.operators.reports import ranked_top
from meterline.operators.staging import ntz_literal

EXCERPT_CHARS = 200
BYTES_PER_GB = 1024 ** 3


def _since(ts: str, as_of: dt.datetime, days: int) -> Column:
    return F.col(ts) > ntz_literal(as_of - dt.timedelta(days=days))


def _seconds(ms: Column, scale: int = 2) -> Column:
    """Milliseconds as seconds, rounded half-up, exact."""
    return F.round(ms.cast("decimal(24,3)") / F.lit(1000), scale).cast("double")


def excerpt(text: str = "query_text", chars: int = EXCERPT_CHARS) -> Column:
    """The first ``chars`` characters of a statement, whitespace kept."""
    return F.substring(F.col(text), 1, chars)


def credits_daily(metering: DataFrame, as_of: dt.datetime, days: int = 30,
                  per_warehouse: bool = True) -> DataFrame:
    """Credits per day (and warehouse) over the last ``days`` days, 4 decimals."""
    keys = [F.to_date("start_time").alias("day")]
    if per_warehouse:
        keys.append(F.col("warehouse_name"))
    agg = (metering.filter(_since("start_time", as_of, days)).groupBy(*keys)
           .agg(F.sum("credits_used_compute").alias("c"), F.sum("credits_used_cloud_services").alias("s"),
                F.sum("credits_used").alias("t")))
    out = [F.col("day")] + ([F.col("warehouse_name")] if per_warehouse else [])
    return (agg.select(*out,
                       F.round("c", 4).cast("decimal(38,4)").alias("credits_compute"),
                       F.round("s", 4).cast("decimal(38,4)").alias("credits_cloud_services"),
                       F.round("t", 4).cast("decimal(38,4)").alias("credits_total"))
            .orderBy(*(["day", "warehouse_name"] if per_warehouse else ["day"])))


def cost_month(metering: DataFrame, as_of: dt.datetime, price: str = "3.00") -> DataFrame:
    """Credits since the first day of ``as_of``'s month and their estimated cost.

    Always one row; sums are NULL when no row qualifies.
    """
    month_start = dt.datetime(as_of.year, as_of.month, 1)
    total = (metering.filter(F.col("start_time") >= ntz_literal(month_start))
             .agg(F.sum("credits_used").alias("s")))
    return total.select(
        F.lit(month_start.date()).alias("month"),
        F.round("s", 2).cast("decimal(38,2)").alias("credits"),
        F.round(F.col("s") * F.lit(price).cast("decimal(10,2)"), 2).cast("decimal(38,2)").alias("estimated_cost_usd"))


def _microseconds(column: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    seconds = F.expr(f"cast(cast({column} - timestamp_ntz'1970-01-01' as interval second) as decimal(18,6))")
    return (seconds * 1_000_000).cast("bigint")


def credits_by_user(history: DataFrame, metering: DataFrame, price: str = "3.00") -> DataFrame:
    """Credits and cost per month, warehouse and user, shared by how long each user's queries ran.

    Every metered span is shared among the queries that ran in it, over several
    spans if they took that long. Spans without queries go to the user NULL.
    Queries and spans meet by clock hour, so no hour is compared with another.
    """
    hour = 3_600_000_000
    spans = (metering.groupBy("warehouse_name", "start_time", "end_time").agg(F.sum("credits_used").alias("credits_used"))
             .withColumns({"opens": _microseconds("start_time"), "closes": _microseconds("end_time")}))
    ran = (history.where("warehouse_name is not null and total_elapsed_time > 0")
           .select("warehouse_name", "user_name", _microseconds("start_time").alias("began"), "total_elapsed_time")
           .withColumn("ended", F.col("began") + F.col("total_elapsed_time") * 1000))

    def by_hour(df: DataFrame, start: str, end: str) -> DataFrame:
        hours = F.sequence(F.floor(F.col(start) / hour), F.floor((F.col(end) - 1) / hour))
        return df.where(F.col(end) > F.col(start)).withColumn("hour", F.explode(hours))

    pieces = by_hour(ran, "began", "ended").join(by_hour(spans, "opens", "closes"), ["warehouse_name", "hour"])
    overlap = F.least("ended", "closes", (F.col("hour") + 1) * hour) - F.greatest("began", "opens", F.col("hour") * hour)
    span = ["warehouse_name", "opens", "closes"]
    used = pieces.withColumn("used", overlap).where("used > 0").groupBy(*span, "user_name").agg(F.sum("used").alias("used"))
    shares = used.withColumn("share", F.col("used") / F.sum("used").over(Window.partitionBy(*span))).drop("used")
    credits = F.sum(F.col("credits_used").cast("double") * F.coalesce("share", F.lit(1.0)))
    return (spans.join(shares, span, "left")
            .groupBy(F.date_format("start_time", "yyyy-MM").alias("month"), "warehouse_name", "user_name").agg(credits.alias("credits"))
            .withColumn("cost_usd", F.col("credits") * float(price)))


def queries_health(history: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Volume, failures (status FAIL), failure rate and durations of recent queries."""
    recent = history.filter(_since("start_time", as_of, days))
    agg = recent.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("execution_status") == "FAIL").alias("failed"),
                     F.sum("total_elapsed_time").alias("ms"),
                     F.max("total_elapsed_time").alias("max_ms"))
    return agg.select(
        F.col("n").cast("bigint").alias("total_queries"),
        F.col("failed").cast("bigint").alias("failed_queries"),
        pct(F.col("failed"), F.col("n")).alias("fail_rate_pct"),
        # hundredths of a second = sum_ms / (10 n), rounded half-up on exact integers
        (div_half_up(F.col("ms").cast("long"), F.col("n") * F.lit(10)).cast("double") / F.lit(100.0))
        .alias("avg_duration_s"),
        _seconds(F.col("max_ms")).alias("max_duration_s"))


def top_queries(history: DataFrame, as_of: dt.datetime, days: int = 7, k: int = 10,
                by: str = "duration") -> DataFrame:
    """The k longest (``by="duration"``) or most credit-consuming (``by="credits"``) recent queries."""
    recent = history.filter(_since("start_time", as_of, days))
    if by == "duration":
        order = [F.col("total_elapsed_time").desc_nulls_last(), F.col("query_id").asc()]
    elif by == "credits":
        order = [F.col("credits_used_cloud_services").desc_nulls_last(), F.col("query_id").asc()]
    else:
        raise ValueError("by must be 'duration' or 'credits'")
    top = ranked_top(recent, k, order)
    return top.select("rank", "query_id", excerpt().alias("query_excerpt"), "user_name", "warehouse_name",
                      _seconds(F.col("total_elapsed_time")).alias("duration_s"),
                      "credits_used_cloud_services").orderBy("rank")


def failed_queries(history: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    return (history.filter((F.col("execution_status") == "FAIL") & _since("start_time", as_of, days))
            .select("query_id", excerpt().alias("query_excerpt"), "error_code", "error_message",
                    "user_name", "start_time")
            .orderBy(F.col("start_time").desc(), "query_id"))


def storage_usage(storage: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Daily storage sizes in GB (3 decimals) for dates after ``date(as_of) - days``."""
    cutoff = as_of.date() - dt.timedelta(days=days)

    def gb(c: str) -> Column:
        # Thousandths of a GB with narrow decimal types, so the quotient keeps 11
        # decimals: enough to place bytes / 2^30 exactly against a rounding tie.
        thousandths = (F.col(c).cast("decimal(20,0)") * F.lit(1000)).cast("decimal(23,0)")
        return F.round(thousandths / F.lit(BYTES_PER_GB), 0).cast("double") / F.lit(1000.0)

    return (storage.filter(F.col("usage_date") > F.lit(cutoff))
            .select("usage_date", gb("storage_bytes").alias("storage_gb"),
                    gb("stage_bytes").alias("stage_gb"), gb("failsafe_bytes").alias("failsafe_gb"))
            .orderBy("usage_date"))


QUOTA_LEVELS = [(100, "suspend_immediate"), (95, "suspend"), (80, "notify"), (50, "notify")]


def quota_status(metering: DataFrame, quota: float = 100, levels=tuple(QUOTA_LEVELS)) -> DataFrame:
    """Month-to-date credits per day against a monthly quota, with the level reached."""
    daily = (metering.groupBy(F.to_date("start_time").alias("day"))
             .agg(F.sum("credits_used").cast("decimal(38,6)").alias("credits_day")))
    # One partition per month holds at most 31 daily rows.
    w = (Window.partitionBy(F.trunc("day", "month")).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    mtd = daily.withColumn("credits_mtd", F.sum("credits_day").over(w).cast("decimal(38,6)"))
    pct_used = F.lit(100.0) * F.col("credits_mtd").cast("double") / F.lit(float(quota))
    level = F.lit("ok")
    threshold = F.lit(None).cast("int")
    for t, name in sorted(levels, key=lambda x: x[0]):
        reached = F.col("pct_used") >= F.lit(float(t))
        level = F.when(reached, F.lit(name)).otherwise(level)
        threshold = F.when(reached, F.lit(int(t))).otherwise(threshold)
    return (mtd.withColumn("pct_used", pct_used)
            .select("day", "credits_day", "credits_mtd", "pct_used",
                    threshold.alias("threshold_pct"), level.alias("level"))
            .orderBy("day"))


def load_history(raw: DataFrame) -> DataFrame:
    """Per source file: rows, load time, pickup range and rows outside the file's month."""
    month = F.regexp_extract("source_file", r"yellow_tripdata_(\d{4}-\d{2})", 1)
    p = F.col("tpep_pickup_datetime")
    pickup_month = F.format_string("%04d-%02d", F.year(p), F.month(p))
    stray = p.isNull() | (pickup_month != month)
    return (raw.groupBy("source_file")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                 F.max("loaded_at").alias("loaded_at"),
                 F.min(p).alias("first_pickup"), F.max(p).alias("last_pickup"),
                 F.count_if(stray).cast("bigint").alias("stray_rows"))
            .orderBy("source_file"))


def mart_row_counts(trips: DataFrame) -> DataFrame:
    """Rows of the enriched table and of each mart, from one pass over enriched rows.

    Each mart has exactly one row per distinct key of the enriched rows (pickup
    date, pickup zone id, pickup hour), so its row count is that distinct count.
    """
    return trips.agg(
        F.count(F.lit(1)).alias("staging_metric_rows"),
        F.count_distinct(F.to_date("pickup_datetime")).alias("final_daily_rows"),
        F.count_distinct("pu_location_id").alias("final_zone_rows"),
        F.count_distinct("pickup_hour").alias("final_hourly_rows"))


FRESHNESS_COUNTS = {"int": "staging_metric_rows", "daily_summary": "final_daily_rows", "zone_analysis": "final_zone_rows", "hourly_patterns": "final_hourly_rows"}


def _freshness(last: DataFrame, as_of: dt.datetime) -> DataFrame:
    checked = ntz_literal(as_of)
    return last.select(
        "last_load_at",
        boundary_diff("HOUR", F.col("last_load_at"), checked).cast("bigint").alias("hours_since_last_load"),
        *[F.col(n).cast("bigint").alias(n) for n in ("raw_rows", *FRESHNESS_COUNTS.values())],
        checked.alias("checked_at"))


def freshness_report(raw: DataFrame, trips: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Last raw load, clock hours since it, and row counts of raw, enriched and marts.

    Two single-row aggregates (raw, enriched) joined on a constant key.
    """
    last = (raw.agg(F.max("loaded_at").alias("last_load_at"), F.count(F.lit(1)).alias("raw_rows"))
            .withColumn("__k", F.lit(1)))
    return _freshness(last.join(F.broadcast(mart_row_counts(trips).withColumn("__k", F.lit(1))), "__k"), as_of)


def freshness_from_counts(raw: DataFrame, rows: dict[str, int], as_of: dt.datetime) -> DataFrame:
    """The same report with the layers' row counts as given, so that no trip is cleaned for it."""
    last = raw.agg(F.max("loaded_at").alias("last_load_at"), F.count(F.lit(1)).alias("raw_rows"))
    return _freshness(last.withColumns({column: F.lit(rows[layer]) for layer, column in FRESHNESS_COUNTS.items()}), as_of)


def stale_tables(raw: DataFrame, stored: dict[str, dict]) -> DataFrame:
    """Which stored tables lag behind the raw trips, by what each recorded at its build.

    ``stored`` gives a table's ``rows``, ``trips`` and ``covers``, the newest load it
    was built from; a table without them was never built. A raw file is missing from
    a table if it was loaded later. Only the lineage columns of the trips are read.
    """
    files = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("newest"))
    newest = F.max("newest")

    def line(name: str, rows, trips, last, missing) -> Column:
        return F.struct(F.lit(name).alias("table_name"), rows.cast("bigint").alias("row_count"), trips.cast("bigint").alias("trip_count"),
                        last.cast("timestamp_ntz").alias("last_load_at"), missing.cast("bigint").alias("missing_files"))

    total = F.coalesce(F.sum("n"), F.lit(0))
    lines = [line("raw", total, total, newest, F.lit(0))]
    for name, record in stored.items():
        covers = F.lit(record.get("covers")).cast("timestamp_ntz")
        later = F.count_if(F.col("source_file").isNotNull() & (covers.isNull() | (F.col("newest") > covers)))
        lines.append(line(name, F.lit(record.get("rows", 0)), F.lit(record.get("trips", 0)), covers, later))
    rows = files.agg(*[x.alias(f"t{k}") for k, x in enumerate(lines)])
    return (rows.select(F.inline(F.array(*[f"t{k}" for k in range(len(lines))])))
            .withColumn("status", F.when(F.col("missing_files") == 0, "current").otherwise("stale")))
