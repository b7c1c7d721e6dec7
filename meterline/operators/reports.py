"""Report queries over enriched trips and the marts.

Reports that read a mart roll up at most one row per day, hour or zone, so
their sorts and windows run on small inputs. Reports over enriched trips are
single grouped aggregations with map-side partial aggregation. Top-k reports
sort with ``orderBy(...).limit(k)``, which Spark executes as a distributed
take-ordered, and break ties on the row's key so results are deterministic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from meterline.functions.exprs import cents, cents_to_decimal, count_where, pct
from meterline.functions.joins import dimension_join
from meterline.functions.labels import UNKNOWN_BOROUGHS
from meterline.operators.enrich import is_weekend
from meterline.operators.staging import keep_all, staging_rules


def _mean(sum_col, count_col):
    """Unrounded mean as a double (NULL on an empty group)."""
    return F.try_divide(sum_col.cast("double"), count_col.cast("double"))


def ranked_top(df: DataFrame, k: int | None, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (all rows when k is None) with a 1-based rank."""
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    # The window sees at most k rows (or a small mart), so a global order is cheap.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def cleaning_yield(raw: DataFrame) -> DataFrame:
    """Raw rows, rows that pass every cleaning rule, rows removed and their share, in one pass."""
    counts = raw.agg(F.count(F.lit(1)).alias("raw_rows"), count_where(keep_all(staging_rules())).alias("clean_rows"))
    return counts.select(
        F.col("raw_rows").cast("bigint"), F.col("clean_rows").cast("bigint"),
        (F.col("raw_rows") - F.col("clean_rows")).cast("bigint").alias("removed_rows"),
        pct(F.col("raw_rows") - F.col("clean_rows"), F.col("raw_rows")).alias("removed_pct"))


def global_kpis(trips: DataFrame) -> DataFrame:
    """Headline totals and unrounded means over enriched trips."""
    n = F.count(F.lit(1))
    revenue_c = F.sum(cents("total_amount"))
    return trips.agg(
        n.cast("bigint").alias("trip_count"),
        cents_to_decimal(revenue_c).alias("total_revenue"),
        F.try_divide(revenue_c.cast("double"), n.cast("double") * F.lit(100.0)).alias("avg_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.sum("trip_distance").alias("total_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("avg_speed_mph").alias("avg_speed_mph"),
        F.avg(F.col("passenger_count").cast("double")).alias("avg_passengers"),
    )


def top_zones_by_revenue(zone_mart: DataFrame, k: int = 10) -> DataFrame:
    top = ranked_top(zone_mart, k, [F.col("total_revenue").desc_nulls_last(),
                                    F.col("pu_location_id").asc_nulls_last()])
    return top.select("rank", "pu_location_id", "zone", "borough", "total_trips", "total_revenue")


def borough_rollup(zone_mart: DataFrame) -> DataFrame:
    """Trips and (already rounded) revenue summed per borough, NULL its own group."""
    return (zone_mart.groupBy("borough")
            .agg(F.sum("total_trips").cast("bigint").alias("total_trips"),
                 F.sum("total_revenue").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("borough").asc_nulls_last()))


def peak_hours(hourly: DataFrame) -> DataFrame:
    top = ranked_top(hourly, None, [F.col("trip_count").desc(), F.col("pickup_hour").asc()])
    return top.select("rank", "pickup_hour", "trip_count", "avg_speed")


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Mean daily trip count per ISO weekday of the dates present."""
    d = F.col("trip_date")
    return (daily.groupBy((F.weekday(d) + 1).cast("int").alias("iso_weekday"),
                          F.dayname(d).alias("day_name"))
            .agg(F.avg(F.col("trip_count").cast("double")).alias("avg_daily_trips"))
            .orderBy("iso_weekday"))


def record_days(daily: DataFrame, k: int = 3, busiest: bool = True) -> DataFrame:
    """The k busiest (or quietest) dates, ties broken by the earlier date."""
    count_order = F.col("trip_count").desc() if busiest else F.col("trip_count").asc()
    top = ranked_top(daily, k, [count_order, F.col("trip_date").asc()])
    return top.select("rank", "trip_date", "trip_count")


def monthly_trend(daily: DataFrame) -> DataFrame:
    return (daily.groupBy(F.date_format("trip_date", "yyyy-MM").alias("month"))
            .agg(F.sum("trip_count").cast("bigint").alias("trip_count"),
                 F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"))
            .orderBy("month"))


def distance_mix(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("categorie_distance")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("__rev"))
            .select("categorie_distance", F.col("trip_count").cast("bigint"),
                    _mean(F.col("__rev"), F.col("trip_count")).alias("avg_total_amount"))
            .orderBy(F.col("trip_count").desc(), "categorie_distance"))


def day_period_mix(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("periode_journee").agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))
            .orderBy(F.col("trip_count").desc(), "periode_journee"))


def with_total_share(grouped: DataFrame, count_col: str, share_col: str,
                     scale_pct: bool = False, scale: int | None = 2) -> DataFrame:
    """Add each group's share of the total count.

    The total is a window over the few grouped rows, so the input is read once.
    """
    joined = grouped.withColumn("__total", F.sum(count_col).over(Window.partitionBy()))
    if scale_pct:
        share = pct(F.col(count_col), F.col("__total"), scale)
    else:
        share = F.try_divide(F.col(count_col).cast("double"), F.col("__total").cast("double"))
    return joined.withColumn(share_col, share).drop("__total")


def payment_mix(trips: DataFrame) -> DataFrame:
    """Per payment type: trips, share of all trips, mean unrounded card tip rate."""
    card = F.col("payment_type") == 1
    rate = F.when(card & (F.col("fare_amount") != 0),
                  F.lit(100.0) * F.col("tip_amount").cast("double") / F.col("fare_amount").cast("double"))
    grouped = (trips.groupBy("payment_type")
               .agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"), F.avg(rate).alias("__tip")))
    shared = with_total_share(grouped, "trip_count", "share")
    return (shared.select("payment_type", "trip_count", "share",
                          F.when(F.col("payment_type") == 1, F.col("__tip")).alias("avg_card_tip_pct"))
            .orderBy(F.col("trip_count").desc(), "payment_type"))


def yearly_growth(daily: DataFrame) -> DataFrame:
    """Trips and revenue per year with % change on the previous calendar year."""
    yearly = (daily.groupBy(F.year("trip_date").cast("int").alias("year"))
              .agg(F.sum("trip_count").cast("bigint").alias("trip_count"),
                   F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue")))
    w = Window.orderBy("year")  # one row per year
    prev_year = F.lag("year").over(w)
    consecutive = prev_year == F.col("year") - 1

    def change(c: str):
        prev = F.lag(c).over(w)
        return F.when(consecutive, F.try_divide(F.lit(100.0) * (F.col(c) - prev).cast("double"),
                                                prev.cast("double")))

    return yearly.select("year", "trip_count", "total_revenue",
                         change("trip_count").alias("trips_change_pct"),
                         change("total_revenue").alias("revenue_change_pct")).orderBy("year")


def weekend_split(trips: DataFrame) -> DataFrame:
    day_type = F.when(is_weekend("pickup_datetime"), "Weekend").otherwise("Weekday")
    return (trips.groupBy(day_type.alias("day_type"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("trip_distance").alias("avg_distance"),
                 F.sum("total_amount").alias("__rev"))
            .select("day_type", F.col("trip_count").cast("bigint"), "avg_distance",
                    _mean(F.col("__rev"), F.col("trip_count")).alias("avg_total_amount"))
            .orderBy("day_type"))


def daily_activity(daily: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return daily.agg(n.cast("bigint").alias("days"),
                     _mean(F.sum("trip_count"), n).alias("avg_daily_trips"),
                     _mean(F.sum("total_revenue"), n).alias("avg_daily_revenue"))


def unknown_zone_share(zone_mart: DataFrame) -> DataFrame:
    b = F.col("borough")
    unknown = b.isNull() | b.isin(UNKNOWN_BOROUGHS)
    agg = zone_mart.agg(F.sum(F.when(unknown, F.col("total_trips")).otherwise(0)).alias("unknown_trips"),
                        F.sum("total_trips").alias("total_trips"))
    return agg.select(F.coalesce(F.col("unknown_trips"), F.lit(0)).cast("bigint").alias("unknown_trips"),
                      F.coalesce(F.col("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
                      pct(F.col("unknown_trips"), F.col("total_trips")).alias("unknown_share_pct"))


# Report -> the column that names its rows; None for reports of one row.
REPORT_ITEMS = {
    "cleaning_yield": None, "global_kpis": None, "daily_activity": None, "yearly_growth": "year", "top_zones_by_revenue": "pu_location_id",
    "borough_rollup": "borough", "peak_hours": "pickup_hour", "weekday_profile": "iso_weekday", "monthly_trend": "month",
    "busiest_days": "trip_date", "quietest_days": "trip_date", "distance_mix": "categorie_distance", "day_period_mix": "periode_journee",
    "payment_mix": "payment_type", "weekend_split": "day_type", "unknown_zone_share": None,
}


def yield_from_counts(raw_rows: DataFrame, clean_rows: int) -> DataFrame:
    """The cleaning yield, given how many rows the cleaned table has; the raw rows are only counted."""
    raw, clean = F.count(F.lit(1)), F.lit(clean_rows).cast("bigint")
    return raw_rows.agg(raw.alias("raw_rows"), clean.alias("clean_rows"), (raw - clean).alias("removed_rows"), pct(raw - clean, raw).alias("removed_pct"))


def figures(section: str, report: DataFrame) -> DataFrame:
    """A report as rows (section, item, measure, value), one for each numeric column of each of its rows."""
    key = REPORT_ITEMS[section]
    item = F.col(key).cast("string") if key else F.lit("")
    measures = [f.name for f in report.schema.fields if isinstance(f.dataType, NumericType) and f.name != key]
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return report.select(F.lit(section).alias("section"), item.alias("item"), F.inline(pairs))


def analysis_report(raw: DataFrame, trips: DataFrame, clean_rows: int, daily: DataFrame, hourly: DataFrame, zone_mart: DataFrame) -> DataFrame:
    """All figures of the analysis as one table, from stored trips and marts."""
    parts = {
        "cleaning_yield": yield_from_counts(raw, clean_rows), "global_kpis": global_kpis(trips), "daily_activity": daily_activity(daily),
        "yearly_growth": yearly_growth(daily), "top_zones_by_revenue": top_zones_by_revenue(zone_mart), "borough_rollup": borough_rollup(zone_mart),
        "peak_hours": peak_hours(hourly), "weekday_profile": weekday_profile(daily), "monthly_trend": monthly_trend(daily),
        "busiest_days": record_days(daily, busiest=True), "quietest_days": record_days(daily, busiest=False), "distance_mix": distance_mix(trips),
        "day_period_mix": day_period_mix(trips), "payment_mix": payment_mix(trips), "weekend_split": weekend_split(trips),
        "unknown_zone_share": unknown_zone_share(zone_mart),
    }
    return reduce(DataFrame.unionByName, [figures(section, report) for section, report in parts.items()])


def _zone_names(zones: DataFrame, column: str, alias: str) -> DataFrame:
    return zones.select(F.col("LocationID").cast("bigint").alias("__zid"), F.col(column).alias(alias))


def od_pairs(trips: DataFrame) -> DataFrame:
    """Trips and revenue in whole cents per (pickup id, dropoff id), aggregated before any join."""
    return (trips.groupBy("pu_location_id", "do_location_id")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum(cents("total_amount")).alias("revenue_c")))


def od_flows_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    pairs = od_pairs(trips)
    named = dimension_join(pairs, _zone_names(zones, "Zone", "pu_zone"), "pu_location_id", "__zid")
    named = dimension_join(named, _zone_names(zones, "Zone", "do_zone"), "do_location_id", "__zid")
    return named.select("pu_location_id", "do_location_id", "pu_zone", "do_zone",
                        F.col("trip_count").cast("bigint"),
                        cents_to_decimal(F.col("revenue_c")).alias("total_revenue"))


def _od_rollup(trips: DataFrame, zones: DataFrame, column: str, pu_name: str, do_name: str) -> DataFrame:
    """Trips and revenue per (pickup, dropoff) value of a lookup column.

    Aggregates by id pair first, names the ids with the lookup, then rolls the
    (small) pair table up; an id without a lookup row gives NULL, its own group.
    """
    pairs = od_pairs(trips)
    named = dimension_join(pairs, _zone_names(zones, column, pu_name), "pu_location_id", "__zid")
    named = dimension_join(named, _zone_names(zones, column, do_name), "do_location_id", "__zid")
    return (named.groupBy(pu_name, do_name)
            .agg(F.sum("trip_count").cast("bigint").alias("trip_count"),
                 cents_to_decimal(F.sum("revenue_c")).alias("total_revenue")))


def od_flows_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup borough, dropoff borough)."""
    return _od_rollup(trips, zones, "Borough", "pu_borough", "do_borough")


def od_flows_by_service_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup service zone, dropoff service zone)."""
    return _od_rollup(trips, zones, "service_zone", "pu_service_zone", "do_service_zone")
