"""Trips kept by source file: corrected files, damaged files, and loads that stop midway."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from meterline.plans.deliveries import refresh_from_deliveries
from meterline.sources import file_tables
from meterline.sources.sinks import published_record, read_published
from tests.test_loading import month_rows, write_month

JANUARY, FEBRUARY, MARCH = (f"yellow_tripdata_2024-0{m}.parquet" for m in (1, 2, 3))


def put(spark, scratch, name, n, **extra):
    """Deliver a monthly file with n made-up trips, in place of one of that name."""
    month = name[len("yellow_tripdata_"):][:7]
    shutil.rmtree(os.path.join(scratch, "_tmp_" + name), ignore_errors=True)
    write_month(spark, month_rows(spark, month, n, **extra), scratch, name)


def counts(spark, root, table):
    return dict(file_tables.read_files(spark, root, table).groupBy("source_file").count().collect())


@pytest.fixture()
def places(spark, scratch):
    put(spark, scratch, JANUARY, 3)
    put(spark, scratch, FEBRUARY, 4)
    return f"{scratch}/landing", f"{scratch}/root"


def test_corrected_file_replaces_its_rows_in_both_tables(spark, scratch, places):
    landing, root = places
    assert file_tables.read_files(spark, root).count() == 0
    assert file_tables.load_deliveries(spark, landing, root) == [JANUARY, FEBRUARY]
    before = {r.source_file: r.loaded_at for r in file_tables.read_files(spark, root, "raw").collect()}
    assert file_tables.load_deliveries(spark, landing, root) == []
    put(spark, scratch, FEBRUARY, 2)
    put(spark, scratch, MARCH, 5, trip_distance=-1.0)  # staging drops all of them
    assert file_tables.load_deliveries(spark, landing, root) == [FEBRUARY, MARCH]
    assert counts(spark, root, "raw") == {JANUARY: 3, FEBRUARY: 2, MARCH: 5} and counts(spark, root, "int") == {JANUARY: 3, FEBRUARY: 2}
    after = {r.source_file: r.loaded_at for r in file_tables.read_files(spark, root, "raw").collect()}
    assert after[JANUARY] == before[JANUARY] and after[FEBRUARY] > before[FEBRUARY]


@pytest.mark.parametrize("stop", ["int_trip_metrics", "commit"])
def test_stopped_load_changes_nothing_and_can_run_again(spark, scratch, places, monkeypatch, stop):
    landing, root = places
    file_tables.load_deliveries(spark, landing, root)
    put(spark, scratch, FEBRUARY, 1)

    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(file_tables, stop, fail)
        with pytest.raises(InterruptedError):
            file_tables.load_deliveries(spark, landing, root)
    for table in ("raw", "int"):
        assert counts(spark, root, table) == {JANUARY: 3, FEBRUARY: 4}
    file_tables.load_deliveries(spark, landing, root)
    for table in ("raw", "int"):
        assert counts(spark, root, table) == {JANUARY: 3, FEBRUARY: 1}


def test_second_of_two_loads_at_a_time_fails(spark, places):
    landing, root = places
    file_tables.load_deliveries(spark, landing, root)
    number, files = file_tables.snapshot(spark, root)
    file_tables.commit(spark, root, number + 1, files)
    with pytest.raises(RuntimeError, match="another load"):
        file_tables.commit(spark, root, number + 1, {})
    assert file_tables.snapshot(spark, root) == (number + 1, files)


def test_only_sound_files_are_loaded_and_mended_ones_come_later(spark, scratch, places):
    landing, root = places
    put(spark, scratch, MARCH, 6)
    sizes = {m: os.path.getsize(f"{landing}/yellow_tripdata_2024-0{m}.parquet") for m in (1, 2, 3)}
    manifest = spark.createDataFrame([(2024, m, size) for m, size in sizes.items()] + [(2024, 4, 0)], "year int, month int, expected_bytes long")
    shutil.copy(f"{landing}/{JANUARY}", f"{landing}/yellow_tripdata_2024-01 (1).parquet")
    whole = {name: open(f"{landing}/{name}", "rb").read() for name in (FEBRUARY, MARCH)}
    for name, content in ((FEBRUARY, whole[FEBRUARY][:500]), (MARCH, b"")):  # damaged on purpose
        with open(f"{landing}/{name}", "wb") as file:
            file.write(content)
    report = [tuple(r)[1:] for r in file_tables.load_checked_files(spark, landing, root, manifest).collect()]
    assert report == [(1, "ok", 3), (2, "size_mismatch", 0), (3, "absent_or_empty", 0), (4, "absent_or_empty", 0)]
    for name, content in whole.items():
        with open(f"{landing}/{name}", "wb") as file:
            file.write(content)
        os.utime(f"{landing}/{name}", (1e9, 1e9))  # older than what was loaded
    report = [tuple(r)[1:] for r in file_tables.load_checked_files(spark, landing, root, manifest).collect()]
    assert report == [(1, "ok", 3), (2, "ok", 4), (3, "ok", 6), (4, "absent_or_empty", 0)]
    assert counts(spark, root, "raw") == {JANUARY: 3, FEBRUARY: 4, MARCH: 6}


def test_marts_follow_even_if_the_first_run_stopped_after_loading(spark, scratch, places):
    landing, root = places
    zones = spark.createDataFrame([(i, "Made-up", f"Zone {i}", "N/A") for i in range(1, 266)], "LocationID int, Borough string, Zone string, service_zone string")
    file_tables.load_deliveries(spark, landing, root)  # and no further
    assert refresh_from_deliveries(spark, landing, root, zones).count() == 7
    assert read_published(spark, root, "final", "daily_summary").agg(F.sum("trip_count")).first()[0] == 7
    first = published_record(spark, root, "final", "zone_analysis")
    assert (first["trips"], first["snapshot"]) == (7, 1)
    put(spark, scratch, JANUARY, 1)
    refresh_from_deliveries(spark, landing, root, zones)
    assert published_record(spark, root, "final", "hourly_patterns")["trips"] == 5
