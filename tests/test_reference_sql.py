"""Every job that has a reference statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from meterline.jobs import landing, monitoring, profile, reports, trips
from meterline.jobs.sql_catalog import reference_sql
from meterline.plans import build
from tests.oracle import assert_same_rows, duckdb_over

JOB_MODULES = (trips, reports, profile, monitoring, landing, build)
SQL = reference_sql()


def job_for(name: str):
    for module in JOB_MODULES:
        for candidate in (name, f"{name}_job"):
            fn = getattr(module, candidate, None)
            if callable(fn):
                return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same_rows(job_for(name)(spark, sf001), duckdb_over(sf001), SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(job_for(name)(spark, odd), duckdb_over(odd), SQL[name])
