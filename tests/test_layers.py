"""Published layers: their records, reports that read them, and checks that run while they are written."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from meterline.jobs import monitoring, reports, trips
from meterline.operators import quality
from meterline.operators.marts import fact_trips
from meterline.operators.reports import REPORT_ITEMS
from meterline.plans import build, layers
from meterline.sources.tables import read_raw_trips, read_zones


@pytest.fixture()
def tables(sf0001, scratch):
    """A tables folder of its own, so that nothing is published for it yet."""
    for name in ("taxi_trips", "taxi_zones"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def reads(df) -> str:
    """The files and columns that a plan scans."""
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return "\n".join(line for line in text.splitlines() if line.startswith(("Location", "ReadSchema")))


def test_reports_read_the_stored_mart_until_trips_change(spark, tables):
    fresh = reports.monthly_trend(spark, tables)
    want = fresh.collect()
    assert "taxi_trips" in reads(fresh)
    trips.daily_summary(spark, tables)
    stored = reports.monthly_trend(spark, tables)
    assert "taxi_trips" not in reads(stored) and stored.collect() == want
    more = spark.read.parquet(f"{tables}/taxi_trips.parquet").limit(5)
    more.unionByName(spark.read.parquet(f"{tables}/taxi_trips.parquet")).write.parquet(f"{tables}/more")
    os.rename(f"{tables}/taxi_trips.parquet", f"{tables}/old.parquet")
    os.rename(f"{tables}/more", f"{tables}/taxi_trips.parquet")
    assert "taxi_trips" in reads(reports.monthly_trend(spark, tables))


def test_freshness_is_the_same_from_records(spark, tables):
    counted = monitoring.load_freshness(spark, tables).collect()
    layers.publish_layers(read_raw_trips(spark, tables), read_zones(spark, tables), trips.warehouse_root(spark, tables))
    recorded = monitoring.load_freshness(spark, tables)
    assert recorded.collect() == counted and "fare_amount" not in reads(recorded)
    assert {r.status for r in monitoring.stale_tables(spark, tables).collect()} == {"current"}


def test_stale_tables_name_what_is_missing(spark, tables, scratch):
    raw, zones, root = read_raw_trips(spark, tables), read_zones(spark, tables), f"{scratch}/root"
    loads = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    older = raw.where(F.col("loaded_at") <= F.lit(str(loads[-3])).cast("timestamp_ntz"))
    layers.publish_layers(older, zones, root, ["daily_summary", "int"])
    layers.publish_layers(raw.limit(0), zones, root, ["hourly_patterns"])
    rows = monitoring.stale_tables(spark, tables, root)
    assert "fare_amount" not in reads(rows)
    got = {r.table_name: r for r in rows.collect()}
    assert (got["raw"].row_count, got["raw"].status, got["raw"].last_load_at) == (raw.count(), "current", loads[-1])
    assert (got["daily_summary"].missing_files, got["daily_summary"].last_load_at, got["daily_summary"].status) == (2, loads[-3], "stale")
    assert got["daily_summary"].trip_count == got["int"].row_count == got["int"].trip_count
    everything = raw.select("source_file").distinct().count()
    for name in ("hourly_patterns", "zone_analysis"):  # built from nothing, and never built
        assert (got[name].row_count, got[name].trip_count, got[name].last_load_at, got[name].missing_files) == (0, 0, None, everything)


def test_analysis_report_holds_every_figure(spark, tables, scratch):
    root = f"{scratch}/root"
    with pytest.raises(FileNotFoundError):
        reports.analysis_report(spark, tables, root)
    layers.publish_layers(read_raw_trips(spark, tables), read_zones(spark, tables), root)
    got = {(r.section, r.item, r.measure): r.value for r in reports.analysis_report(spark, tables, root).collect()}
    want = {}
    for section, key in REPORT_ITEMS.items():
        for row in getattr(reports, section)(spark, tables).collect():
            item = "" if key is None else None if row[key] is None else str(row[key])
            want |= {(section, item, name): value for name, value in row.asDict().items() if name != key and not isinstance(value, str)
                     and name not in ("zone", "borough", "day_name", "trip_date")}
    assert got.keys() == want.keys()
    for place, value in want.items():
        assert got[place] == (None if value is None else pytest.approx(float(value), rel=1e-9)), place


def test_facts_keep_every_trip_once_and_broadcast_the_lookup(spark, tables):
    enriched, zones = trips.enriched(spark, tables), read_zones(spark, tables)
    facts = fact_trips(enriched, zones)
    assert facts.select(*enriched.columns).exceptAll(enriched).count() == 0 and facts.count() == enriched.count()
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_checks_during_the_write_equal_checks_after_it(spark, tables, scratch):
    table = trips.enriched(spark, tables)
    checks = [c for c in quality.default_checks() if c.table in ("stg", "int")]
    counts, known = quality.write_checked(table, f"{scratch}/checked", checks)
    assert counts == {"rows": table.count(), "trips": table.count()} and len(known) == len(checks)
    both = {"stg": table, "int": table}
    assert quality.quality_suite(both, checks, known).collect() == quality.quality_suite(both, checks).collect()
    # Values outside a list are still counted once each.
    odd = table.withColumn("vendor_id", F.when(F.col("pickup_hour") < 12, F.col("pickup_hour") % 2 + 90).otherwise(F.lit(1)))
    _, known = quality.write_checked(odd, f"{scratch}/odd", checks)
    assert {c.column for c in checks if c not in known} == {"vendor_id"}
    rows = {(r.column_name, r.check_kind): r.failures for r in quality.quality_suite({"stg": odd, "int": odd}, checks, known).collect()}
    assert rows["vendor_id", "accepted_values"] == 2
    assert build.quality_suite_job(spark, tables).count() == 41
