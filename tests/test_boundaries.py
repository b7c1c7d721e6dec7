"""Boundary cases of the cleaning rules, the metrics and the profiles, worked out by hand.

All trips here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterline.operators import enrich, marts, monitoring, profile, staging
from tests.rows import raw_rows


def kept(spark, overrides):
    return staging.stg_trips(raw_rows(spark, overrides))


def test_passenger_imputation(spark):
    rows = kept(spark, [{"passenger_count": None}, {"passenger_count": 0}, {"passenger_count": 2}])
    assert sorted(r.passenger_count for r in rows.collect()) == [1, 1, 2]


def test_rate_codes(spark):
    rows = kept(spark, [{"RatecodeID": None}, {"RatecodeID": 99}, {"RatecodeID": 7}]).collect()
    assert sorted((r.rate_code_id is None, r.rate_code_libelle) for r in rows) == [
        (False, "Null/unknown"), (True, "Inconnu")]


def test_unknown_vendor_is_kept_and_labelled(spark):
    assert kept(spark, [{"VendorID": 3}]).first().vendor_libelle == "Autre/Inconnu"


def test_amount_rules(spark):
    rows = kept(spark, [{"fare_amount": "0.00"}, {"tip_amount": "0.00"}, {"tip_amount": None}]).collect()
    assert len(rows) == 1 and str(rows[0].tip_amount) == "0.00"


def test_distance_rule(spark):
    rows = kept(spark, [{"trip_distance": d} for d in (0.0, 0.05, 100.0, float("nan"))]).collect()
    assert [r.trip_distance for r in rows] == [0.05]


def test_brief_rules_keep_other_distances(spark):
    raw = raw_rows(spark, [{"trip_distance": 0.05}, {"trip_distance": 100.0}])
    out = profile.filter_survival(raw, profile.brief_rules()).first()
    assert (out.kept_rows, out.removed_rows) == (1, 1)


def test_minute_boundaries(spark):
    rows = kept(spark, [
        {"tpep_pickup_datetime": "2024-05-01 10:00:00", "tpep_dropoff_datetime": "2024-05-01 15:00:59"},
        {"tpep_pickup_datetime": "2024-05-01 10:00:50", "tpep_dropoff_datetime": "2024-05-01 15:01:10"},
    ]).collect()
    assert [r.pickup_datetime.second for r in rows] == [0]


def test_period(spark):
    rows = kept(spark, [
        {"tpep_pickup_datetime": p, "tpep_dropoff_datetime": d} for p, d in [
            ("2023-12-31 23:59:59", "2024-01-01 00:10:00"),
            ("2024-01-01 00:00:00", "2024-01-01 00:10:00"),
            ("2026-01-01 00:00:00", "2026-01-01 00:10:00")]]).collect()
    assert [str(r.pickup_datetime) for r in rows] == ["2024-01-01 00:00:00"]


def test_duration_and_speed(spark):
    raw = raw_rows(spark, [
        {"trip_distance": 1.0, "tpep_pickup_datetime": "2024-05-01 10:00:00",
         "tpep_dropoff_datetime": "2024-05-01 10:00:45"},
        {"trip_distance": 1.0, "tpep_pickup_datetime": "2024-05-01 11:00:00",
         "tpep_dropoff_datetime": "2024-05-01 11:00:01"},
        {"trip_distance": 1.0, "tpep_pickup_datetime": "2024-05-01 12:00:00.100000",
         "tpep_dropoff_datetime": "2024-05-01 12:00:00.900000"},
        {"trip_distance": 5.0, "tpep_pickup_datetime": "2024-03-10 01:50:00",
         "tpep_dropoff_datetime": "2024-03-10 03:10:00"},
    ])
    rows = {r.pickup_datetime: r for r in enrich.int_trip_metrics(staging.stg_trips(raw)).collect()}
    got = sorted((r.trip_duration_minutes, r.avg_speed_mph) for r in rows.values())
    assert got == sorted([(0.75, 80.0), (0.02, 3000.0), (0.0, None), (80.0, 3.75)])


def test_tip_percentage(spark):
    raw = raw_rows(spark, [{"payment_type": 2, "tip_amount": "0.00"},
                           {"payment_type": 1, "fare_amount": "10.00", "tip_amount": "20.00", "total_amount": "35.00"}])
    got = sorted((r.payment_type, r.tip_percentage) for r in enrich.int_trip_metrics(staging.stg_trips(raw)).collect())
    assert got == [(1, 200.0), (2, None)]


def test_buckets(spark):
    df = spark.createDataFrame([(1.99, 5), (2.0, 6), (10.0, 12), (3.0, 18)], "d double, h int")
    got = df.select(enrich.distance_category("d").alias("c"), enrich.day_period("h").alias("p")).collect()
    assert [(r.c, r.p) for r in got] == [("courte", "nuit"), ("moyenne", "matin"), ("longue", "apres-midi"),
                                         ("moyenne", "soir")]


def test_pooled_speed(spark):
    raw = raw_rows(spark, [
        {"trip_distance": 1.0, "tpep_pickup_datetime": "2024-05-01 10:00:00", "tpep_dropoff_datetime": "2024-05-01 10:02:00"},
        {"trip_distance": 10.0, "tpep_pickup_datetime": "2024-05-01 10:01:00", "tpep_dropoff_datetime": "2024-05-01 10:59:00"},
    ])
    hourly = marts.hourly_patterns(enrich.int_trip_metrics(staging.stg_trips(raw))).first()
    assert hourly.avg_speed == 11.0


def test_unknown_zone_kept_with_null_names(spark):
    raw = raw_rows(spark, [{"PULocationID": 999}])
    zones = spark.createDataFrame([(1, "B", "Z", "Yellow Zone")], "LocationID int, Borough string, Zone string, service_zone string")
    row = marts.zone_analysis(enrich.int_trip_metrics(staging.stg_trips(raw)), zones).first()
    assert row.pu_location_id == 999 and row.borough is None and row.total_trips == 1


def test_billing_gap_tolerance(spark):
    # total = parts + 0.01 (not a mismatch) and parts + 0.02 (a mismatch); parts sum to 23.00
    raw = raw_rows(spark, [{"total_amount": "23.01"}, {"total_amount": "23.02"}])
    out = profile.billing_reconciliation(raw).first()
    assert (out.total_rows, out.mismatched_rows) == (2, 1)


def test_histogram_max_in_last_bin_and_constant_column(spark):
    raw = raw_rows(spark, [{"trip_distance": d} for d in (0.0, 1.5, 3.0, 30.0, 31.0)])
    h = profile.histogram(raw, {"trip_distance": (0.0, 30.0)}, bins=60).collect()
    assert len(h) == 60 and h[-1].row_count == 1 and h[0].row_count == 1 and sum(r.row_count for r in h) == 4
    const = raw_rows(spark, [{"total_amount": "5.00"}, {"total_amount": "5.00"}])
    h2 = profile.histogram(const, {"total_amount": (-10.0, 100.0)}, bins=60).collect()
    assert h2[0].row_count == 2 and sum(r.row_count for r in h2) == 2


def test_empty_monitoring_windows(spark):
    metering = spark.createDataFrame([], "start_time timestamp_ntz, warehouse_name string, credits_used decimal(18,6), "
                                         "credits_used_compute decimal(18,6), credits_used_cloud_services decimal(18,6)")
    history = spark.createDataFrame([], "query_id string, query_text string, user_name string, warehouse_name string, "
                                        "execution_status string, start_time timestamp_ntz, total_elapsed_time bigint, "
                                        "credits_used_cloud_services decimal(18,6)")
    as_of = dt.datetime(2025, 12, 20, 12)
    cost = monitoring.cost_month(metering, as_of).collect()
    assert len(cost) == 1 and cost[0].credits is None and cost[0].estimated_cost_usd is None
    health = monitoring.queries_health(history, as_of).collect()
    assert len(health) == 1 and health[0].total_queries == 0 and health[0].fail_rate_pct is None
    assert health[0].avg_duration_s is None


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    from meterline.sources.tables import conform_raw
    a = marts.daily_summary(enrich.int_trip_metrics(staging.stg_trips(conform_raw(raw))))
    b = marts.daily_summary(enrich.int_trip_metrics(staging.stg_trips(conform_raw(raw.repartition(7)))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_and_staging_partition_the_raw_rows(spark, sf0001):
    from meterline.sources.tables import read_raw_trips
    raw = read_raw_trips(spark, sf0001)
    n, kept_n, rejected = raw.count(), staging.stg_trips(raw).count(), staging.rejected_trips(raw)
    assert kept_n + rejected.count() == n
    assert rejected.filter(F.size("reasons") == 0).count() == 0
