"""Profiling of raw, uncleaned trip rows.

Every profile returns a small table and reads the raw rows in as few passes as
possible: counts for many rules or columns are fused into one aggregation and
then unpivoted, and multi-dimension counts explode each row into its keys
before a single grouped count. Raw rows never reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.exprs import count_where, decode, elapsed_seconds, passes, pct
from meterline.functions.labels import PROFILE_DEFAULT, PROFILE_LABELS
from meterline.operators.quantiles import quantiles_with_stats
from meterline.operators.reports import ranked_top, with_total_share
from meterline.operators.staging import ntz_literal
from meterline.schemas import DESCRIBED_COLUMNS, FARE_PARTS, SOURCE_COLUMNS
from meterline.session import work_root
from meterline.sources.sinks import new_version_path, write_version

MONTH_PATTERN = r"(\d{4}-\d{2})"


def _long_counts(agg_row: DataFrame, names: Sequence[str], label: str, value: str) -> DataFrame:
    """One row per name from a one-row aggregate holding counts ``c0..cN``.

    Columns of the aggregate named ``__...`` (totals) are carried along.
    """
    carried = [c for c in agg_row.columns if c.startswith("__")]
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias(label), F.col(f"c{i}").alias(value), F.lit(i).alias("__ord"))
        for i, n in enumerate(names)]))
    return agg_row.select(rows.alias("r"), *carried).select("r.*", *carried)


# Per source ---------------------------------------------------------------------

def source_month(source_file: str | Column = "source_file") -> Column:
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, MONTH_PATTERN, 1)


def rows_per_source(df: DataFrame) -> DataFrame:
    """Row count per source month (from the file name) and a total row (NULL month)."""
    return (df.select(source_month().alias("source_month"))
            .rollup("source_month").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .orderBy(F.col("source_month").asc_nulls_last()))


# Derived raw metrics ----------------------------------------------------------------

def raw_trip_metrics(df: DataFrame) -> DataFrame:
    """Raw rows plus unrounded duration, speed, tip rate, hour and ISO weekday."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    minutes = elapsed_seconds(p, d).cast("double") / F.lit(60.0)
    fare = F.col("fare_amount").cast("double")
    with_min = df.withColumn("trip_duration_min", minutes)
    return with_min.select(
        "*",
        F.when(F.col("trip_duration_min") > 0,
               F.col("trip_distance") / (F.col("trip_duration_min") / F.lit(60.0))).alias("avg_speed_mph"),
        F.when(fare > 0, F.lit(100.0) * F.col("tip_amount").cast("double") / fare).alias("tip_pct"),
        F.hour(p).alias("pickup_hour"),
        (F.weekday(p) + 1).alias("pickup_dow"),
    )


# Rule counts ------------------------------------------------------------------

ANOMALY_PERIOD = (dt.datetime(2024, 1, 1), dt.datetime(2025, 2, 1))


def anomaly_rules(start: dt.datetime = ANOMALY_PERIOD[0],
                  end: dt.datetime = ANOMALY_PERIOD[1]) -> dict[str, Column]:
    """Fourteen overlapping anomaly rules on raw rows with raw metrics (true = matches)."""
    c = F.col
    p = c("tpep_pickup_datetime")
    return {
        "fare_negative": c("fare_amount") < 0,
        "total_negative": c("total_amount") < 0,
        "tip_negative": c("tip_amount") < 0,
        "total_zero": c("total_amount") == 0,
        "distance_zero": c("trip_distance") == 0,
        "distance_over_100": c("trip_distance") > 100,
        "distance_over_1000": c("trip_distance") > 1000,
        "pickup_not_before_dropoff": p >= c("tpep_dropoff_datetime"),
        "duration_not_positive": c("trip_duration_min") <= 0,
        "duration_over_24h": c("trip_duration_min") > 1440,
        "passengers_zero": c("passenger_count") == 0,
        "passengers_null": c("passenger_count").isNull(),
        "speed_over_100": c("avg_speed_mph") > 100,
        "outside_period": (p < ntz_literal(start)) | (p >= ntz_literal(end)),
    }


def rule_counts(df: DataFrame, rules: Mapping[str, Column], label: str = "rule",
                count_col: str = "row_count", share_col: str = "share_pct") -> DataFrame:
    """Rows matching each rule (NULL does not match) and share of all rows; one pass."""
    names = list(rules)
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [count_where(r).alias(f"c{i}") for i, r in enumerate(rules.values())]
    long = _long_counts(df.agg(*aggs), names, label, count_col)
    return (long.select(label, F.col(count_col).cast("bigint").alias(count_col),
                        pct(F.col(count_col), F.col("__total")).alias(share_col), "__ord")
            .orderBy("__ord").drop("__ord"))


def anomaly_counts(df: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    metrics = raw_trip_metrics(df)
    return rule_counts(metrics, rules if rules is not None else anomaly_rules())


# Billing reconciliation ----------------------------------------------------------------

CENTS = "decimal(12,2)"


def billing_gap(total: str = "total_amount", parts: Sequence[str] = tuple(FARE_PARTS)) -> Column:
    """total minus the sum of its parts (NULL parts as 0), in exact cents; NULL if total is."""
    s = None
    for p in parts:
        term = F.coalesce(F.col(p).cast(CENTS), F.lit(0).cast(CENTS))
        s = term if s is None else s + term
    return (F.col(total).cast(CENTS) - s).cast("decimal(14,2)")


def is_mismatch(gap: Column, tol: str = "0.01") -> Column:
    return passes(F.abs(gap) > F.lit(tol).cast("decimal(4,2)"))


def billing_reconciliation(df: DataFrame, tol: str = "0.01") -> DataFrame:
    gap = billing_gap()
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(is_mismatch(gap, tol)).alias("mismatched_rows"))
    return agg.select(F.col("total_rows").cast("bigint"), F.col("mismatched_rows").cast("bigint"),
                      pct(F.col("mismatched_rows"), F.col("total_rows")).alias("mismatch_pct"))


def gap_attribution(df: DataFrame, suspects: Sequence[str] = ("congestion_surcharge", "extra"),
                    tol: str = "0.01") -> DataFrame:
    """Per suspect column: mismatched rows whose gap is plus or minus that column."""
    gap = billing_gap()
    mism = is_mismatch(gap, tol)
    aggs = [F.count(F.lit(1)).alias("__total"), F.count_if(mism).alias("__mism")]
    for i, s in enumerate(suspects):
        v = F.coalesce(F.col(s).cast(CENTS), F.lit(0).cast(CENTS))
        aggs.append(F.count_if(mism & passes((gap == v) | (gap == -v))).alias(f"c{i}"))
    long = _long_counts(df.agg(*aggs), list(suspects), "suspect", "matched_rows")
    return (long.select("suspect", F.col("matched_rows").cast("bigint"),
                        pct(F.col("matched_rows"), F.col("__total")).alias("pct_of_rows"),
                        pct(F.col("matched_rows"), F.col("__mism")).alias("pct_of_mismatches"), "__ord")
            .orderBy("__ord").drop("__ord"))


def gap_distribution(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-zero gaps, ties broken by the smaller gap."""
    counts = (df.select(billing_gap().alias("gap"))
              .filter(F.col("gap").isNotNull() & (F.col("gap") != 0))
              .groupBy("gap").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))
    top = ranked_top(counts, k, [F.col("row_count").desc(), F.col("gap").asc()])
    return top.select("rank", "gap", "row_count")


# Duplicates ------------------------------------------------------------------

def _marked(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``cols`` with a 128-bit fingerprint over them, and the fingerprints that occur more than once.

    The shuffle carries a fingerprint and a count instead of whole rows. The
    repeated fingerprints are written, so that Spark knows their size when it
    decides whether to broadcast them.
    """
    marked = df.select(*cols, F.xxhash64(*cols).alias("__a"), F.xxhash64(F.lit(1), *cols).alias("__b"))
    repeated = marked.groupBy("__a", "__b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return marked, write_version(repeated, new_version_path(work_root(df.sparkSession), "profile", "repeated_rows"))


def _suspects(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose fingerprint over ``cols`` occurs more than once, and hardly any others."""
    marked, repeated = _marked(df, cols)
    return marked.join(repeated, ["__a", "__b"], "left_semi")


def without_repeats(df: DataFrame, cols: Sequence[str] = tuple(SOURCE_COLUMNS)) -> DataFrame:
    """Each combination of ``cols`` once (NULLs equal).

    Gives the rows of ``select(*cols).distinct()``, which holds whole rows in memory
    and shuffles them all. Here only rows that repeat are grouped by their values.
    """
    marked, repeated = _marked(df, cols)
    single, copies = (marked.join(repeated, ["__a", "__b"], how).select(*cols) for how in ("left_anti", "left_semi"))
    return single.unionByName(copies.distinct())


def duplicate_groups(df: DataFrame, cols: Sequence[str] = tuple(SOURCE_COLUMNS)) -> DataFrame:
    """Each combination of ``cols`` present more than once (NULLs equal), with its number of copies."""
    # Whole values are compared, so rows that only share a fingerprint stay apart. Partial
    # aggregation makes a row repeated millions of times one record per task.
    copies = _suspects(df, cols).groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return copies.filter(F.col("copies") > 1)


def duplicate_rows(df: DataFrame, cols: Sequence[str] = tuple(SOURCE_COLUMNS)) -> DataFrame:
    """Total rows, distinct rows over ``cols`` (NULLs equal) and the difference."""
    surplus = duplicate_groups(df, cols).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"), F.lit(1).alias("__k"))
    total = df.agg(F.count(F.lit(1)).alias("total_rows"), F.lit(1).alias("__k"))
    return total.join(surplus, "__k").select("total_rows", (F.col("total_rows") - F.col("duplicate_rows")).alias("distinct_rows"), "duplicate_rows")


# Column profiles ----------------------------------------------------------------

def null_profile(df: DataFrame) -> DataFrame:
    """Per column: type as read, NULL count and share (NaN is not NULL)."""
    names = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(n).isNull()).alias(f"c{i}") for i, n in enumerate(names)]
    long = _long_counts(df.agg(*aggs), names, "column_name", "null_count")
    type_of = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(types[n]))])
    return (long.select("column_name", type_of[F.col("column_name")].alias("data_type"),
                        F.col("null_count").cast("bigint"),
                        pct(F.col("null_count"), F.col("__total")).alias("null_pct"), "__ord")
            .orderBy("__ord").drop("__ord"))


def brief_rules() -> dict[str, Column]:
    """The cleaning rules of the project brief (true = row kept)."""
    c = F.col
    return {
        "fare_positive": c("fare_amount") > 0,
        "total_positive": c("total_amount") > 0,
        "tip_not_negative": c("tip_amount") >= 0,
        "chronological": c("tpep_pickup_datetime") < c("tpep_dropoff_datetime"),
        "distance_plausible": c("trip_distance").between(0.1, 100),
        "zones_present": c("PULocationID").isNotNull() & c("DOLocationID").isNotNull(),
        "passengers_positive": c("passenger_count") > 0,
    }


def control_rules() -> dict[str, Column]:
    """The development sample's control rules (true = row kept)."""
    c = F.col
    return {
        "fare_positive": c("fare_amount") > 0,
        "total_positive": c("total_amount") > 0,
        "distance_positive": c("trip_distance") > 0,
        "passengers_present": c("passenger_count").isNotNull(),
        "chronological": c("tpep_pickup_datetime") < c("tpep_dropoff_datetime"),
    }


def filter_survival(df: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows kept (all rules pass, NULL failing) and removed, with the kept share."""
    rules = rules if rules is not None else brief_rules()
    keep = None
    for r in rules.values():
        keep = passes(r) if keep is None else keep & passes(r)
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(keep).alias("kept_rows"))
    return agg.select(F.col("total_rows").cast("bigint"), F.col("kept_rows").cast("bigint"),
                      (F.col("total_rows") - F.col("kept_rows")).cast("bigint").alias("removed_rows"),
                      pct(F.col("kept_rows"), F.col("total_rows")).alias("kept_pct"))


def value_distribution(df: DataFrame, label_sets: Mapping[str, Mapping] | None = None,
                       default: str = PROFILE_DEFAULT) -> DataFrame:
    """Count and share of every value (NULL its own group) of several columns, labelled."""
    label_sets = label_sets if label_sets is not None else PROFILE_LABELS
    names = list(label_sets)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("value"),
                 decode(F.col(n), label_sets[n], default).alias("label"), F.lit(i).alias("__ord"))
        for i, n in enumerate(names)])).alias("kv")).select("kv.*")
    grouped = (long.groupBy("column_name", "value", "label", "__ord")
               .agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))
    totals = (grouped.groupBy("__ord").agg(F.sum("row_count").alias("__total")))
    joined = grouped.join(F.broadcast(totals), "__ord")
    return (joined.select("column_name", "value", "label", "row_count",
                          pct(F.col("row_count"), F.col("__total")).alias("share_pct"), "__ord")
            .orderBy("__ord", F.col("row_count").desc(), F.col("value").asc_nulls_last())
            .drop("__ord"))


def top_pickup_zones(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent pickup ids (NULL its own group) with share of all rows."""
    grouped = (df.groupBy(F.col("PULocationID").cast("bigint").alias("PULocationID"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))
    # Shares need the total of all groups, not of the top k.
    shared = with_total_share(grouped, "row_count", "share_pct", scale_pct=True)
    top = ranked_top(shared, k, [F.col("row_count").desc(), F.col("PULocationID").asc_nulls_last()])
    return top.select("rank", "PULocationID", "row_count", "share_pct")


def temporal_volume(df: DataFrame) -> DataFrame:
    """Rows per pickup hour and per ISO weekday, in one pass."""
    p = F.col("tpep_pickup_datetime")
    keys = F.explode(F.array(
        F.struct(F.lit("hour").alias("dimension"), F.hour(p).alias("bucket")),
        F.struct(F.lit("iso_weekday").alias("dimension"), (F.weekday(p) + 1).alias("bucket"))))
    return (df.select(keys.alias("k")).select("k.*")
            .groupBy("dimension", "bucket").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .orderBy("dimension", F.col("bucket").asc_nulls_last()))


# Numeric summaries -------------------------------------------------------------

QUARTILES = (0.25, 0.5, 0.75)

DESCRIBE_SCHEMA = ("column_name string, count bigint, null_count bigint, mean double, std double, "
                   "min double, q25 double, q50 double, q75 double, max double")


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("kv")).select("kv.*")


def describe_numeric(df: DataFrame, cols: Sequence[str] = tuple(DESCRIBED_COLUMNS),
                     exact_quartiles: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, NULLs, mean, sample std, min, lower quartiles and max per column.

    Quartiles are exact lower quantiles (position ``ceil(p * n)``): one summary
    pass gives the moments and approximate brackets, a second pass selects the
    exact values inside the brackets. With ``exact_quartiles=False`` the
    Greenwald-Khanna approximations (within ``n / accuracy`` positions) are
    returned from the single summary pass.
    """
    spark = df.sparkSession
    long = _long_values(raw_trip_metrics(df), cols)
    v = F.col("value")
    extra = {"null_count": F.count_if(v.isNull()), "mean": F.avg(v), "std": F.stddev_samp(v)}
    if exact_quartiles:
        stats, found = quantiles_with_stats(long, QUARTILES, extra=extra)
    else:
        extra["approx"] = F.percentile_approx(v, list(QUARTILES), accuracy)
        stats = long.groupBy("column_name").agg(
            F.count(v).alias("n"), F.min(v).alias("vmin"), F.max(v).alias("vmax"),
            *[a.alias(k) for k, a in extra.items()]).collect()
        found = {(r.column_name, i): (r.approx[i] if r.approx else None)
                 for r in stats for i in range(len(QUARTILES))}
    by_name = {r.column_name: r for r in stats}
    rows = []
    for c in cols:
        r = by_name.get(c)
        n = r.n if r else 0
        has = n > 0
        rows.append((c, n, r.null_count if r else 0,
                     r.mean if has else None, r.std if has else None, r.vmin if has else None,
                     *[found.get((c, i)) if has else None for i in range(len(QUARTILES))],
                     r.vmax if has else None))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


# Histograms -----------------------------------------------------------------

def histogram(df: DataFrame, ranges: Mapping[str, tuple[float, float]], bins: int = 60) -> DataFrame:
    """Equal-width histograms over the values kept in each column's range.

    Values outside ``[lo, hi]`` or NULL are dropped. The bins span the kept
    values' min to max, the last bin closed; all bins are returned, empty ones
    with 0, and without bounds if the column has no kept value. When min equals max every kept value is in bin 1.
    """
    names = list(ranges)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("double").alias("value")) for n in names
    ])).alias("kv")).select("kv.*")
    keep = None
    for n, (lo, hi) in ranges.items():
        cond = (F.col("column_name") == n) & F.col("value").between(float(lo), float(hi))
        keep = cond if keep is None else keep | cond
    kept = long.filter(keep)
    bounds = kept.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    bounds = bounds.withColumn("w", width)
    raw_bin = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1
    binned = (kept.join(F.broadcast(bounds), "column_name")
              .withColumn("bin", F.when(F.col("w") == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("row_count")))
    # The grid of output bins comes from the parameters: a column without kept values has all of them.
    columns = df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    grid = columns.join(bounds, "column_name", "left").select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    out = grid.join(binned, ["column_name", "bin"], "left")
    return (out.select("column_name", "bin",
                       (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                       (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                       F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                       order[F.col("column_name")].alias("__ord"))
            .orderBy("__ord", "bin").drop("__ord"))


DEFAULT_HISTOGRAMS = {"trip_distance": (0.0, 30.0), "total_amount": (-10.0, 100.0)}

