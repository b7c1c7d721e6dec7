"""Repeated rows are found by fingerprint and confirmed by value."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterline.operators import profile


def test_repeated_rows_with_nulls_in_other_places(spark, monkeypatch):
    rows = [(1, None, 0.0), (1, None, -0.0), (None, 1, 0.0), (None, 1, 0.0), (None, 1, 0.0), (2, 2, None), (None, None, None)]
    table = spark.createDataFrame(rows, "a long, b long, c double")

    def found():
        groups = sorted((str(r.a), str(r.b), r.copies) for r in profile.duplicate_groups(table, ["a", "b", "c"]).collect())
        return groups, tuple(profile.duplicate_rows(table, ["a", "b", "c"]).first())

    want = [("1", "None", 2), ("None", "1", 3)], (7, 4, 3)
    assert found() == want
    monkeypatch.setattr(profile.F, "xxhash64", lambda *_: F.lit(5).cast("long"))  # all fingerprints alike
    assert found() == want


def test_no_rows(spark):
    table = spark.createDataFrame([], "a long")
    assert profile.duplicate_groups(table, ["a"]).count() == 0 and tuple(profile.duplicate_rows(table, ["a"]).first()) == (0, 0, 0)


def test_only_fingerprints_are_shuffled_before_the_confirmation(spark, odd):
    from meterline.jobs.profile import duplicate_groups
    plan = duplicate_groups(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_each_row_once(spark, monkeypatch):
    rows = [(1, None, "x"), (1, None, "x"), (None, 1, "x"), (None, 1, "y"), (2, 2, None), (2, 2, None), (2, 2, None), (None, None, None)]
    table = spark.createDataFrame(rows, "a long, b long, c string")

    def found():
        return sorted(map(repr, map(tuple, profile.without_repeats(table, ["a", "b", "c"]).collect())))

    want = sorted(map(repr, set(rows)))
    assert found() == want
    monkeypatch.setattr(profile.F, "xxhash64", lambda *_: F.lit(5).cast("long"))  # all fingerprints alike
    assert found() == want


def test_only_repeated_rows_are_grouped_by_value(spark):
    table = spark.range(1000).select((F.col("id") % 990).alias("a"), F.lit("text").alias("b"))
    once = profile.without_repeats(table, ["a", "b"])
    assert once.count() == 990
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    # The values are grouped in one branch only, above the join that picks the repeated rows.
    assert plan.count("Aggregate") == 1 and "LeftSemi" in plan[plan.index("Aggregate"):] and "LeftAnti" in plan[:plan.index("Aggregate")]
