"""Loaders and streams on small landing folders the tests write themselves."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from meterline.operators import enrich, marts, profile, staging
from meterline.plans.build import run_build
from meterline.plans.incremental import incremental_metrics, mart_rows, rebuild_marts
from meterline.session import warehouse_root
from meterline.sources import audit, landing, lookup, manual
from meterline.sources.sinks import latest_published
from meterline.sources.tables import conform_raw
from meterline.streaming import daily, enriched
from tests.rows import raw_rows


def write_month(spark, rows, folder, name, drop=(), rename=None):
    """Write raw rows as one landing file with the source types (int ids, double money)."""
    df = rows.select(
        F.col("VendorID").cast("int"), "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
        "trip_distance", "RatecodeID", "store_and_fwd_flag", F.col("PULocationID").cast("int"),
        F.col("DOLocationID").cast("int"), "payment_type",
        *[F.col(c).cast("double") for c in ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                                            "improvement_surcharge", "total_amount", "congestion_surcharge",
                                            "Airport_fee", "cbd_congestion_fee"]])
    df = df.drop(*drop)
    if rename:
        df = df.withColumnRenamed(*rename)
    tmp = os.path.join(folder, "_tmp_" + name)
    df.coalesce(1).write.parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    shutil.move(part, os.path.join(folder, "landing", name))


def month_rows(spark, month, n, **extra):
    return raw_rows(spark, [{"tpep_pickup_datetime": f"{month}-0{1 + i % 9} 10:00:00",
                             "tpep_dropoff_datetime": f"{month}-0{1 + i % 9} 10:15:00",
                             "trip_distance": 1.0 + i, **extra} for i in range(n)])


@pytest.fixture()
def landing_dir(spark, scratch):
    write_month(spark, month_rows(spark, "2024-01", 3), scratch, "yellow_tripdata_2024-01.parquet",
                drop=("cbd_congestion_fee",))
    write_month(spark, month_rows(spark, "2025-01", 2, cbd_congestion_fee="0.75"), scratch,
                "yellow_tripdata_2025-01.parquet", rename=("Airport_fee", "airport_fee"))
    # a repeated row stays repeated
    write_month(spark, month_rows(spark, "2025-02", 1).union(month_rows(spark, "2025-02", 1)), scratch,
                "yellow_tripdata_2025-02.parquet")
    # a made-up half-downloaded file that the loader must ignore
    with open(os.path.join(scratch, "landing", "yellow_tripdata_2025-03.parquet.tmp"), "w") as f:
        f.write("partial download")
    return os.path.join(scratch, "landing")


def test_ingest_once_with_lineage_and_drift(spark, scratch, landing_dir):
    root = os.path.join(scratch, "raw")
    table = landing.ingest_landing_files(spark, landing_dir, root)
    assert table.count() == 7
    assert table.schema == landing.RAW_SCHEMA
    per_file = {r.source_file: r for r in table.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("loaded_at").alias("loads"),
        F.count("cbd_congestion_fee").alias("cbd"), F.count("Airport_fee").alias("airport")).collect()}
    assert {k: v.n for k, v in per_file.items()} == {
        "yellow_tripdata_2024-01.parquet": 3, "yellow_tripdata_2025-01.parquet": 2, "yellow_tripdata_2025-02.parquet": 2}
    assert all(v.loads == 1 for v in per_file.values())
    assert per_file["yellow_tripdata_2024-01.parquet"].cbd == 0
    assert per_file["yellow_tripdata_2025-01.parquet"].airport == 2
    # a rerun adds nothing; a new file adds only its rows
    assert landing.ingest_landing_files(spark, landing_dir, root).count() == 7
    write_month(spark, month_rows(spark, "2025-04", 4), scratch, "yellow_tripdata_2025-04.parquet")
    assert landing.ingest_landing_files(spark, landing_dir, root).count() == 11
    assert os.path.exists(os.path.join(landing_dir, "yellow_tripdata_2024-01.parquet"))
    # reset: empties table and history, reloads what is there now
    assert landing.reset_and_reload(spark, landing_dir, root).count() == 11
    assert landing.ingest_landing_files(spark, landing_dir, root).count() == 11


def test_schema_drift_and_union(spark, landing_dir):
    paths = sorted(glob.glob(os.path.join(landing_dir, "*.parquet")))
    drift = {r.source_month: (r.column_count, r.missing_columns)
             for r in audit.schema_drift(spark, paths).collect()}
    assert drift == {"2024-01": (19, ["cbd_congestion_fee"]), "2025-01": (20, []), "2025-02": (20, [])}
    union = audit.union_relaxed(spark, paths)
    assert union.count() == 7 and "Airport_fee" in union.columns and "airport_fee" not in union.columns
    assert union.filter("source_month = '2025-01'").agg(F.count("Airport_fee")).first()[0] == 2
    assert union.filter("source_month = '2024-01'").agg(F.count("cbd_congestion_fee")).first()[0] == 0


def test_scan_chosen_months(spark, landing_dir):
    rows = audit.scan_monthly_parquet(spark, landing_dir, [2024, 2025], [1])
    got = {r.source_month: r.n for r in rows.groupBy("source_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"2024-01": 3, "2025-01": 2}


def test_landing_audit(spark):
    manifest = spark.createDataFrame([(2024, 1, 10), (2024, 2, 0), (2024, 3, 5), (2024, 4, 7), (2024, 5, 9)],
                                     "year int, month int, expected_bytes bigint")
    listing = spark.createDataFrame([
        ("file:/l/yellow_tripdata_2024-01.parquet", 10), ("file:/l/yellow_tripdata_2024-02.parquet", 3),
        ("file:/l/yellow_tripdata_2024-03.parquet", 6), ("file:/l/yellow_tripdata_2024-04.parquet.tmp", 7),
        ("file:/l/yellow_tripdata_2024-05 (1).parquet", 9), ("file:/l/_SUCCESS", 0)],
        "path string, length bigint").withColumn("modificationTime", F.lit(None).cast("timestamp"))
    got = {(r.month): r.status for r in audit.landing_file_audit(manifest, listing).collect()}
    assert got == {1: "ok", 2: "ok", 3: "size_mismatch", 4: "absent_or_empty", 5: "absent_or_empty"}


def test_zone_csv_keeps_text(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    # a made-up three-zone seed
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\r\n"1","EWR","Newark Airport","EWR"\r\n'
                '"2","Queens","Jamaica Bay / Côte","Boro Zone"\r\n"265","N/A","Outside of NYC","N/A"\r\n')
    zones = lookup.load_zone_lookup(spark, path, os.path.join(scratch, "wh"))
    rows = {r.LocationID: r for r in zones.collect()}
    assert rows[2].Zone == "Jamaica Bay / Côte" and rows[265].Borough == "N/A"
    dup = os.path.join(scratch, "dup.csv")
    with open(dup, "w", encoding="utf-8", newline="") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\r\n"1","A","B","EWR"\r\n"1","C","D","EWR"\r\n')
    with pytest.raises(lookup.LookupCheckError):
        lookup.load_zone_lookup(spark, dup, os.path.join(scratch, "wh2"))


def test_insert_rows_by_column_list(spark, scratch):
    table = os.path.join(scratch, "manual")
    out = manual.insert_rows(spark, table, [(1, "yellow_tripdata_2024-01.parquet", -5.0)],
                             ["VendorID", "source_file", "fare_amount"])
    out = manual.insert_rows(spark, table, [(2, "x", 1.0)], ["vendorid", "source_file", "fare_amount"])
    rows = sorted(out.collect(), key=lambda r: r.VendorID)
    assert [r.VendorID for r in rows] == [1, 2] and str(rows[0].fare_amount) == "-5.00"
    assert all(r.loaded_at is not None and r.trip_distance is None for r in rows)


def test_streams_equal_batch(spark, scratch, landing_dir):
    raw = landing.ingest_landing_files(spark, landing_dir, os.path.join(scratch, "raw"))
    batch_enriched = enrich.int_trip_metrics(staging.stg_trips(raw)).drop("loaded_at")
    table = enriched.stream_enriched_trips(spark, landing_dir, os.path.join(scratch, "int"),
                                           os.path.join(scratch, "int_ckpt"), max_files_per_trigger=1)
    assert table.drop("loaded_at").exceptAll(batch_enriched).count() == 0
    assert batch_enriched.exceptAll(table.drop("loaded_at")).count() == 0
    again = enriched.stream_enriched_trips(spark, landing_dir, os.path.join(scratch, "int"),
                                           os.path.join(scratch, "int_ckpt"))
    assert again.count() == table.count()
    state = daily.streaming_daily_summary(spark, landing_dir, os.path.join(scratch, "daily"),
                                          os.path.join(scratch, "daily_ckpt"), max_files_per_trigger=1)
    expected = marts.daily_summary(enrich.int_trip_metrics(staging.stg_trips(raw)))
    assert state.exceptAll(expected).count() == 0 and expected.exceptAll(state).count() == 0


def test_incremental_equals_full_rebuild(spark, scratch, sf0001):
    raw = conform_raw(spark.read.parquet(f"{sf0001}/taxi_trips.parquet"))
    table = os.path.join(scratch, "int")
    older = raw.filter(F.col("loaded_at") < F.expr("TIMESTAMP_NTZ'2025-09-01 00:00:00'"))
    enrich.int_trip_metrics(staging.stg_trips(older)).write.parquet(table)
    stg = staging.stg_trips(raw)
    out = incremental_metrics(stg, table)
    full = enrich.int_trip_metrics(stg)
    assert out.exceptAll(full).count() == 0 and full.exceptAll(out).count() == 0
    assert incremental_metrics(stg, table).count() == full.count()


def test_build_publishes_only_checked_layers(spark, scratch, sf0001):
    raw = conform_raw(spark.read.parquet(f"{sf0001}/taxi_trips.parquet"))
    zones = spark.read.parquet(f"{sf0001}/taxi_zones.parquet")
    root = os.path.join(scratch, "wh")
    with_null_zone = raw.unionByName(raw_rows(spark, [{"PULocationID": None}]))
    report, _ = run_build(with_null_zone, zones, root)
    status = {r.layer: r.status for r in report.collect()}
    assert status["raw"] == "error" and status["stg"] == "skipped" and status["zone_analysis"] == "skipped"
    assert latest_published(spark, root, "final", "daily_summary") is None
    # make the raw layer pass and the lookup complete: every layer is built
    clean = raw.filter(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    ids = [r[0] for r in clean.select("PULocationID").union(clean.select("DOLocationID")).distinct().collect()]
    full_zones = spark.createDataFrame([(int(i), "Queens", f"Zone {i}", "Boro Zone") for i in ids],
                                       "LocationID int, Borough string, Zone string, service_zone string")
    report, tables = run_build(clean, full_zones, root)
    rows = {r.layer: r for r in report.collect()}
    assert [rows[x].status for x in ["raw", "zones", "stg", "daily_summary", "hourly_patterns", "zone_analysis"]] \
        == ["pass"] * 6
    assert rows["int"].status in ("pass", "warn")
    assert rows["int"].row_count == rows["stg"].row_count
    assert latest_published(spark, root, "final", "daily_summary") is not None


def test_incremental_into_month_partitioned_table(spark, scratch, sf0001):
    raw = conform_raw(spark.read.parquet(f"{sf0001}/taxi_trips.parquet"))
    table = os.path.join(scratch, "int_by_month")
    older = raw.filter(F.col("loaded_at") < F.expr("TIMESTAMP_NTZ'2025-09-01 00:00:00'"))
    (enrich.with_month_partition(enrich.int_trip_metrics(staging.stg_trips(older)))
     .write.partitionBy(enrich.MONTH_PARTITION).parquet(table))
    stg = staging.stg_trips(raw)
    out = incremental_metrics(stg, table)
    full = enrich.int_trip_metrics(stg)
    assert out.columns == full.columns
    assert out.exceptAll(full).count() == 0 and full.exceptAll(out).count() == 0
    assert not [n for n in os.listdir(table) if n.endswith(".parquet")]


def test_old_files_load_copies_do_not_and_inserted_rows_stay(spark, scratch, landing_dir):
    raw_root = os.path.join(scratch, "raw")
    assert landing.ingest_landing_files(spark, landing_dir, raw_root, max_files_per_trigger=1).select("loaded_at").distinct().count() == 1
    landing.insert_into_raw(spark, raw_root, [(1, "by hand")], ["VendorID", "source_file"])
    write_month(spark, month_rows(spark, "2024-02", 4), scratch, "yellow_tripdata_2024-02.parquet")
    os.utime(os.path.join(landing_dir, "yellow_tripdata_2024-02.parquet"), (1.7e9, 1.7e9))  # long before the others
    shutil.copy(os.path.join(landing_dir, "yellow_tripdata_2024-01.parquet"), os.path.join(landing_dir, "yellow_tripdata_2024-01 (1).parquet"))
    rows = {r.source_file: r["count"] for r in landing.ingest_landing_files(spark, landing_dir, raw_root).groupBy("source_file").count().collect()}
    assert rows == {"yellow_tripdata_2024-01.parquet": 3, "yellow_tripdata_2025-01.parquet": 2, "yellow_tripdata_2025-02.parquet": 2,
                    "yellow_tripdata_2024-02.parquet": 4, "by hand": 1}
    with pytest.raises(ValueError, match="written by a stream"):
        manual.insert_rows(spark, f"{landing.current_version(spark, raw_root)}/data", [(1,)], ["VendorID"])


def test_marts_after_an_append_equal_those_over_all_trips(spark, scratch):
    zones = spark.createDataFrame([(1, "North", "Harbour", "Boats")], "LocationID int, Borough string, Zone string, service_zone string")
    old = month_rows(spark, "2024-01", 5).withColumn("loaded_at", F.lit("2024-02-01 00:00:00").cast("timestamp_ntz"))
    new = month_rows(spark, "2024-01", 3).withColumn("loaded_at", F.lit("2024-03-01 00:00:00").cast("timestamp_ntz"))
    table, root = os.path.join(scratch, "int"), os.path.join(scratch, "marts")
    for raw in (old, old.union(new)):
        trips = incremental_metrics(staging.stg_trips(raw), table)
        got = mart_rows(rebuild_marts(trips, zones, root)).collect()
    trips = enrich.int_trip_metrics(staging.stg_trips(old.union(new)))
    want = mart_rows({"daily_summary": marts.daily_summary(trips), "hourly_patterns": marts.hourly_patterns(trips), "zone_analysis": marts.zone_analysis(trips, zones)}).collect()
    assert sorted(map(str, got)) == sorted(map(str, want)) and len(got) == 5 + 1 + 1


def test_published_tables_have_one_place_per_tables_folder(spark):
    other = spark.newSession()
    assert warehouse_root(spark, "/tables") == warehouse_root(other, "/tables/") != warehouse_root(spark, "/others")


def test_histogram_has_every_bin_of_a_column_without_values(spark):
    df = spark.createDataFrame([(1.0, 900.0), (2.0, None)], "a double, b double")
    rows = profile.histogram(df, {"a": (0, 10), "b": (0, 10)}, bins=4).collect()
    assert [(r.column_name, r.bin, r.row_count) for r in rows] == [("a", 1, 1), ("a", 2, 0), ("a", 3, 0), ("a", 4, 1)] + [("b", k, 0) for k in range(1, 5)]
