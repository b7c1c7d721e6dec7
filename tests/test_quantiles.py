"""Exact lower quantiles against a brute-force sort, approximate ones within their bound."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from meterline.operators import profile, quantiles


def brute(values, p):
    vals = sorted(v for v in values if v is not None)
    return vals[max(1, math.ceil(p * len(vals))) - 1] if vals else None


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    cols = {
        "skewed": [rng.choice([1.0, 1.0, 1.0, 2.0, 50.0]) for _ in range(3000)],
        "spread": [rng.uniform(-100, 100) for _ in range(2500)] + [None] * 40,
        "tiny": [3.0],
        "pair": [2.0, 1.0],
    }
    rows = [(name, v) for name, vs in cols.items() for v in vs]
    long = spark.createDataFrame(rows, "column_name string, value double").repartition(5)
    probs = [0.25, 0.5, 0.75, 0.01, 1.0]
    got = {(r.column_name, r.qi): r.quantile for r in quantiles.exact_lower_quantiles(long, probs).collect()}
    for name, vs in cols.items():
        for i, p in enumerate(probs):
            assert got[(name, i)] == brute(vs, p), (name, p)


def test_exact_quantiles_recover_when_bracket_misses(spark, monkeypatch):
    real = quantiles._target_rows

    def wrong_brackets(stats_rows, probs):
        # brackets far above every value, as if the approximation had failed
        return [(*t[:5], 5000.0, 6000.0, *t[7:]) for t in real(stats_rows, probs)]

    monkeypatch.setattr(quantiles, "_target_rows", wrong_brackets)
    vals = [float(v) for v in range(1000)]
    long = spark.createDataFrame([("c", v) for v in vals], "column_name string, value double")
    got = {r.qi: r.quantile for r in quantiles.exact_lower_quantiles(long, [0.25, 0.5]).collect()}
    assert got == {0: brute(vals, 0.25), 1: brute(vals, 0.5)}


def test_describe_numeric_exact_and_approx(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    metrics = profile.raw_trip_metrics(raw)
    exact = {r.column_name: r for r in profile.describe_numeric(raw).collect()}
    approx = {r.column_name: r for r in profile.describe_numeric(raw, exact_quartiles=False).collect()}
    for col in ["trip_distance", "total_amount", "trip_duration_min", "avg_speed_mph", "passenger_count"]:
        values = [r[0] for r in metrics.select(F.col(col).cast("double")).collect()]
        present = sorted(v for v in values if v is not None)
        n = len(present)
        assert exact[col]["count"] == n and exact[col]["null_count"] == len(values) - n
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert exact[col][q] == brute(values, p)
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(present) if v == approx[col][q]]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n
