"""Durations are wall-clock differences in any session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterline.functions.exprs import boundary_diff, elapsed_seconds


def test_durations_ignore_the_session_time_zone(spark):
    times = [("2024-03-10 01:50:00", "2024-03-10 02:20:00"), ("2024-03-10 02:59:59.9", "2024-03-10 03:00:00.1"),
             ("2024-01-01 00:00:01.2", "2024-01-01 00:00:00.5"), ("2024-01-02 00:00:00", "2024-01-01 23:59:00")]
    rows = spark.createDataFrame(times, "a string, b string").select(*[F.col(c).cast("timestamp_ntz").alias(c) for c in "ab"])
    want = [(30, 1800, 0, 1800), (1, 1, 1, 0), (0, -1, 0, 0), (-1, -60, -1, -60)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = rows.select(boundary_diff("MINUTE", "a", "b"), boundary_diff("SECOND", "a", "b"), boundary_diff("HOUR", "a", "b"), elapsed_seconds("a", "b")).collect()
            assert [tuple(r)[:2] + tuple(r)[3:] for r in got] == [w[:2] + w[3:] for w in want]
            assert [r[2] for r in got] == [1, 1, 0, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
