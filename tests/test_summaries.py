"""Merged numeric summaries: right figures, and only new loads are read."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meterline.operators import profile, summaries


def assert_describes(got, trips):
    """Exact figures equal the direct summary's; quartiles are values within 1 % of their positions."""
    got, metrics = {r.column_name: r for r in got.collect()}, profile.raw_trip_metrics(trips).cache()
    want = profile.describe_numeric(trips, exact_quartiles=False).collect()
    assert [r.column_name for r in want] == list(got)
    for row in want:
        own = got[row.column_name]
        for name in ("count", "null_count", "min", "max"):
            assert own[name] == row[name], (row.column_name, name)
        for name in ("mean", "std"):
            assert own[name] == (row[name] if row[name] is None else pytest.approx(row[name], rel=1e-9))
        values = sorted(r[0] for r in metrics.select(F.col(row.column_name).cast("double")).collect() if r[0] is not None)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            at = math.ceil(p * len(values))
            assert min((abs(i - at) for i, v in enumerate(values, 1) if v == own[name]), default=0 if own[name] is None else len(values)) <= 0.01 * len(values)


def test_summaries_follow_new_corrected_and_removed_files(spark, sf0001, scratch, monkeypatch):
    trips = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    files = sorted(r[0] for r in trips.select("source_file").distinct().where("source_file is not null").collect())
    read, plain = [], summaries.summarize_loads

    def noted(rows):
        read.append({r[0] for r in rows.select("source_file").distinct().collect()})
        return plain(rows)

    monkeypatch.setattr(summaries, "summarize_loads", noted)
    first = trips.where(F.col("source_file").isin(files[:-2]))
    assert_describes(summaries.describe_summaries(summaries.refresh_summaries(first, scratch)), first)
    more = trips.where(F.col("source_file").isin(files[:-1]))
    summaries.refresh_summaries(more, scratch)
    summaries.refresh_summaries(more, scratch)
    corrected = more.where(F.col("source_file") != files[1]).where((F.col("source_file") != files[0]) | (F.col("total_amount") > 10))
    assert_describes(summaries.describe_summaries(summaries.refresh_summaries(corrected, scratch)), corrected)
    assert read == [set(files[:-2]), {files[-2]}, {files[0]}]


def test_summaries_of_odd_and_empty_tables(spark, odd, scratch):
    trips = spark.read.parquet(f"{odd}/taxi_trips.parquet")
    for rows, root in ((trips, f"{scratch}/odd"), (trips.limit(0), f"{scratch}/empty")):
        summaries.refresh_summaries(rows, root)
        assert_describes(summaries.describe_summaries(summaries.refresh_summaries(rows, root)), rows)
