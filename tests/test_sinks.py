"""Versioned tables: readers see the newest published version only."""

from __future__ import annotations

import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from meterline.sources import sinks


def test_newest_published_version_serves(spark, scratch):
    first, first_path = sinks.materialize_table(spark.range(3), scratch, "final", "t")
    assert sinks.latest_published(spark, scratch, "final", "t") == first_path
    unpublished, second_path = sinks.materialize_table(spark.range(5), scratch, "final", "t", publish=False)
    assert second_path > first_path and unpublished.count() == 5
    assert sinks.latest_published(spark, scratch, "final", "t") == first_path
    assert sinks.read_published(spark, scratch, "final", "t").count() == 3
    sinks.publish_version(spark, second_path)
    assert sinks.read_published(spark, scratch, "final", "t").count() == 5
    assert os.path.isdir(first_path)


def test_nothing_published_yet(spark, scratch):
    assert sinks.latest_published(spark, scratch, "final", "missing") is None
    assert sinks.read_published(spark, scratch, "final", "missing") is None


def test_partitioned_write_reads_back(spark, scratch):
    df = spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "id int, pickup_ym string")
    path = os.path.join(scratch, "p")
    back = sinks.write_version(df, path, ["pickup_ym"])
    assert {"pickup_ym=2024-01", "pickup_ym=2024-02"} <= set(os.listdir(path))
    assert sorted(r.id for r in back.collect()) == [1, 2]


def test_partitioned_write_does_not_sort_its_rows(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    # What a task may keep open while it writes; 0 means that it sorts.
    open_files = F.udf(lambda _: int(TaskContext.get().getLocalProperty(setting) or 0), "int")
    df = spark.range(4).select("id", open_files("id").alias("open_files"), (F.col("id") % 2).alias("part"))
    back = sinks.write_version(df, os.path.join(scratch, "open"), ["part"])
    assert sorted(r.id for r in back.collect()) == [0, 1, 2, 3]
    assert all(r.open_files > 0 for r in back.collect())
    assert spark.conf.get(setting) == before
