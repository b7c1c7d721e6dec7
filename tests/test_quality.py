"""Every kind of check passes on clean input and fails on a violating one."""

from __future__ import annotations

from meterline.operators import quality


def frame(spark):
    return spark.createDataFrame([(1, "a", 5.0), (2, "b", 7.0), (3, None, None)], "id int, code string, x double")


def test_single_checks_pass_and_fail(spark):
    df = frame(spark)
    assert quality.check_not_null(df, "id").count() == 0
    assert quality.check_not_null(df, "code").count() == 1
    assert quality.check_unique(df, "id").count() == 0
    assert quality.check_unique(df.union(df), "id").count() == 3
    assert quality.check_accepted_values(df, "code", ["a", "b"]).count() == 0
    assert quality.check_accepted_values(df, "code", ["a"]).collect()[0]["code"] == "b"
    assert quality.check_accepted_range(df, "x", 0, 10).count() == 0
    assert quality.check_accepted_range(df, "x", 6, None).count() == 1
    assert quality.check_expression(df, "x >= 0").count() == 0
    assert quality.check_expression(df, "x > 5").count() == 1
    parent = spark.createDataFrame([(1,), (2,), (3,)], "pid int")
    assert quality.check_relationships(df, "id", parent, "pid").count() == 0
    assert quality.check_relationships(df, "id", parent.filter("pid < 3"), "pid").count() == 1


def test_suite_counts_failures_and_severity(spark):
    df = frame(spark)
    checks = [
        quality.Check("t", "code", "not_null"),
        quality.Check("t", "id", "unique"),
        quality.Check("t", "code", "accepted_values", values=("a",)),
        quality.Check("t", "x", "accepted_range", severity=quality.WARN, min_value=6),
        quality.Check("t", "x", "expression", expression="x >= 0"),
        quality.Check("t", "id", "relationships", parent="p", parent_field="pid"),
    ]
    parent = spark.createDataFrame([(1,), (2,)], "pid int")
    got = {(r.column_name, r.check_kind): (r.failures, r.status)
           for r in quality.quality_suite({"t": df, "p": parent}, checks).collect()}
    assert got == {
        ("code", "not_null"): (1, "error"),
        ("id", "unique"): (0, "pass"),
        ("code", "accepted_values"): (1, "error"),
        ("x", "accepted_range"): (1, "warn"),
        ("x", "expression"): (0, "pass"),
        ("id", "relationships"): (1, "error"),
    }


def test_default_suite_has_41_checks_on_seven_tables():
    checks = quality.default_checks()
    assert len(checks) == 41
    assert {c.table for c in checks} == set(quality.LAYER_TABLES)
    assert len({(c.table, c.column, c.kind) for c in checks}) == 41
    assert [c for c in checks if c.severity == quality.WARN] == [
        c for c in checks if (c.table, c.column) in {("int", "avg_speed_mph"), ("zone_analysis", "pu_location_id")}
        and c.kind in ("accepted_range", "relationships")]


def test_values_outside(spark):
    df = spark.createDataFrame([(1, 9), (8, 2), (8, None)], "a bigint, b bigint")
    got = sorted(tuple(r) for r in quality.values_outside(df, {"a": [1, 2], "b": [2]}).collect())
    assert got == [("a", 8, 2), ("b", 9, 1)]
