"""Staging, enrichment and the three marts against their DuckDB statements."""

from __future__ import annotations

import pytest

from meterline.jobs import trips, trips_sql
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    ("staging_trips", trips.staging_trips, trips_sql.STAGING_TRIPS_SQL),
    ("enriched_trips", trips.enriched_trips, trips_sql.ENRICHED_TRIPS_SQL),
    ("daily_summary", trips.daily_summary, trips_sql.DAILY_SUMMARY_SQL),
    ("hourly_patterns", trips.hourly_patterns, trips_sql.HOURLY_PATTERNS_SQL),
    ("zone_analysis", trips.zone_analysis, trips_sql.ZONE_ANALYSIS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_over(sf001), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), duckdb_over(odd), sql)


def test_enriched_keeps_row_count_and_marts_sum(spark, sf001):
    enriched = trips.enriched_trips(spark, sf001)
    n = enriched.count()
    assert n == trips.staging_trips(spark, sf001).count()
    daily = trips.daily_summary(spark, sf001)
    hourly = trips.hourly_patterns(spark, sf001)
    zones = trips.zone_analysis(spark, sf001)
    assert daily.groupBy().sum("trip_count").first()[0] == n
    assert hourly.groupBy().sum("trip_count").first()[0] == n
    assert zones.groupBy().sum("total_trips").first()[0] == n
