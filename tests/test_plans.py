"""Physical plans: filters reach the scan, columns are pruned, dimensions are broadcast
after aggregation, fused profiles scan once, and no Python UDF appears anywhere."""

from __future__ import annotations

import pytest

from meterline.jobs import monitoring, profile, reports, trips
from meterline.operators import enrich, marts, staging
from meterline.sources.tables import read_raw_trips, read_zones


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_staging_filters_reach_the_scan(spark, sf0001):
    text = formatted(staging.stg_trips(read_raw_trips(spark, sf0001)))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    for piece in ["GreaterThanOrEqual(tpep_pickup_datetime", "LessThan(tpep_pickup_datetime",
                  "GreaterThan(trip_distance,0.0)", "LessThan(trip_distance,100.0)", "IsNotNull(PULocationID)"]:
        assert piece in pushed


def test_amount_limits_reach_the_scan(spark, sf0001):
    text = formatted(trips.cleaned(spark, sf0001))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThan(fare_amount,0.0)" in pushed and "GreaterThan(total_amount,0.0)" in pushed


def test_daily_mart_reads_only_needed_columns(spark, sf0001):
    text = formatted(marts.daily_summary(enrich.int_trip_metrics(staging.stg_trips(read_raw_trips(spark, sf0001)))))
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "store_and_fwd_flag" not in schema and "source_file" not in schema and "congestion_surcharge" not in schema


def test_zone_mart_aggregates_then_broadcasts_the_lookup(spark, sf0001):
    trips_df = enrich.int_trip_metrics(staging.stg_trips(read_raw_trips(spark, sf0001)))
    text = formatted(marts.zone_analysis(trips_df, read_zones(spark, sf0001)))
    assert "BroadcastHashJoin" in text
    head = text.split("\n\n")[0]
    assert head.index("BroadcastHashJoin") < head.index("HashAggregate")


def test_fused_profiles_scan_once(spark, sf0001):
    for job in (profile.anomaly_counts, profile.null_profile, trips.rejection_reasons,
                profile.billing_reconciliation, profile.temporal_volume):
        assert plan(job(spark, sf0001)).count("FileScan parquet") == 1, job.__name__


@pytest.mark.parametrize("job", [trips.staging_trips, trips.daily_summary, reports.od_flows_by_zone,
                                 reports.payment_mix, profile.value_distribution, profile.histogram,
                                 profile.raw_trip_metrics, monitoring.quota_status, monitoring.top_queries_by_duration])
def test_no_python_udf(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
