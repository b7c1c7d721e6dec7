"""Publishing layers: views recomputed on read and versioned, fully rebuilt tables.

A rebuilt table is never overwritten in place. Each build writes a complete new
version folder; readers take the newest version carrying a ``_PUBLISHED``
marker. The previous version therefore keeps serving until the new one is
written (and, in the full build, checked), and a failed build leaves it
untouched. Folders are only ever created, never deleted, by this module.

The marker also says what the version holds: its rows, the trips they stand for,
and whatever the builder adds, such as the newest load that it covers. The counts
are taken while the rows are written, and monitoring reads them from there.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterline.session import RECOMMENDED_CONF

PUBLISHED_MARKER = "_PUBLISHED"
OPEN_FILES = 100  # of a task, one for each partition folder it writes to


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it exists."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def move_new(spark: SparkSession, source: str, target: str) -> bool:
    """Give a file its final name in one step; False if the name is taken."""
    fs, jpath = _fs(spark, target)
    return not fs.exists(jpath) and bool(fs.rename(_fs(spark, source)[1], jpath))


def new_version_name() -> str:
    """Sortable, unique version folder name."""
    return f"v={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def new_version_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}/{new_version_name()}"


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query recomputed on every read, as a temporary view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@contextmanager
def partitions_kept_open(spark: SparkSession) -> Iterator[None]:
    """Writes to partition folders that start in this block do not sort their rows first.

    A task that sorts holds all its rows in memory. One with a file open for each
    folder holds encoded columns only. Beyond OPEN_FILES folders it sorts the rest.
    Without the sort between them, computing and writing rows would be generated as
    one method, too large to be compiled, so that limit holds here as well.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES), limit: RECOMMENDED_CONF[limit]}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_partitioned(df: DataFrame, path: str, *columns: str) -> None:
    """Write rows to a new folder, laid out by the given columns."""
    with partitions_kept_open(df.sparkSession):
        df.write.partitionBy(*columns).parquet(path)


def write_measured(df: DataFrame, path: str, measures: dict[str, Column], partition_by: list[str] | None = None) -> dict:
    """Write a complete table to a new folder; returns aggregates of its rows, collected on the way."""
    seen = Observation()
    observed = df.observe(seen, *[column.alias(name) for name, column in measures.items()])
    if partition_by:
        write_partitioned(observed, path, *partition_by)
    else:
        observed.write.parquet(path)
    return seen.get


def content_counts(df: DataFrame) -> dict[str, Column]:
    """Rows, and the trips they stand for: one each, or the mart's own counts."""
    counted = next((F.coalesce(F.sum(c), F.lit(0)) for c in ("trip_count", "total_trips") if c in df.columns), F.count(F.lit(1)))
    return {"rows": F.count(F.lit(1)), "trips": counted}


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a complete table version to a new folder and read it back."""
    write_measured(df, path, {"rows": F.count(F.lit(1))}, partition_by)
    return df.sparkSession.read.parquet(path)


def publish_version(spark: SparkSession, path: str, record: dict | None = None) -> None:
    """Mark a written version as the one readers should use; `record` says what it holds."""
    write_text(spark, f"{path.rstrip('/')}/{PUBLISHED_MARKER}", json.dumps(record or {}, default=str))


def materialize_table(df: DataFrame, root: str, layer: str, name: str, publish: bool = True,
                      partition_by: list[str] | None = None, record: dict | None = None) -> tuple[DataFrame, str]:
    """Fully rebuild a table in its layer as a new version; returns (table, path)."""
    path = new_version_path(root, layer, name)
    counts = write_measured(df, path, content_counts(df), partition_by)
    if publish:
        publish_version(df.sparkSession, path, {**counts, **(record or {})})
    return df.sparkSession.read.parquet(path), path


def latest_published(spark: SparkSession, root: str, layer: str, name: str) -> str | None:
    """Path of the newest published version of a table, or None."""
    base = f"{root.rstrip('/')}/{layer}/{name}"
    for version in reversed([v for v in list_children(spark, base) if v.startswith("v=")]):
        if path_exists(spark, f"{base}/{version}/{PUBLISHED_MARKER}"):
            return f"{base}/{version}"
    return None


def read_published(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame | None:
    path = latest_published(spark, root, layer, name)
    return spark.read.parquet(path) if path else None


def published_record(spark: SparkSession, root: str, layer: str, name: str) -> dict | None:
    """What the newest published version of a table holds, without reading it; None if there is none."""
    path = latest_published(spark, root, layer, name)
    return json.loads(read_text(spark, f"{path}/{PUBLISHED_MARKER}") or "{}") if path else None
