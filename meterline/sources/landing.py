"""Loading monthly landing files into the typed raw trip table, exactly once.

The landing folder holds one immutable Parquet file per month
(``yellow_tripdata_YYYY-MM.parquet``). The loader is a Structured Streaming
query over that folder with a declared schema and a file sink:

* the file source's checkpoint remembers which files were read, so a rerun
  adds nothing and a file that lands later adds only its own rows;
* the file sink commits each micro-batch through its own log, so a job that
  stops at any point resumes without loss or duplicates, and readers never
  see a half-written batch;
* ``trigger(availableNow=True)`` makes it a batch job that processes what has
  landed and stops.

Columns are matched by name ignoring case, an absent column is NULL, integers
are widened to bigint and money is cast to decimal(12,2). ``source_file`` is
the file name and ``loaded_at`` the start of the load that read it.

A raw table lives under a root folder as versions ``v=...``, each holding a
``data`` folder (the sink), a ``checkpoint`` folder (its load history) and,
once rows have been inserted by hand, a ``manual`` folder with them.
Emptying the table and its history means starting a new version; older
versions are left in place for the operator to archive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.schemas import LANDING_READ_SCHEMA, RAW_SCHEMA
from meterline.sources.manual import insert_rows
from meterline.sources.sinks import list_children, new_version_name

# Exact monthly names: a renamed copy beside them is not another month.
LANDING_GLOB = "yellow_tripdata_[0-9][0-9][0-9][0-9]-[0-9][0-9].parquet"

# Files per micro-batch: a first load of thousands of files then commits in
# bounded steps, and a failure repeats at most one step.
FILES_PER_BATCH = 64


def landing_stream(spark: SparkSession, landing_dir: str,
                   max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """A streaming read of the landing folder with the declared wide schema."""
    reader = (spark.readStream.schema(LANDING_READ_SCHEMA)
              .option("pathGlobFilter", LANDING_GLOB)
              # By default, files much older than the newest one seen are passed over for good.
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def with_lineage(df: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Add the file name and the load time, then conform to the raw schema.

    Without a given time it is the micro-batch's start.
    """
    at = F.localtimestamp() if loaded_at is None else F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")
    tagged = df.select("*", F.col("_metadata.file_name").alias("source_file"),
                       at.alias("loaded_at"))
    return tagged.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def _versions(spark: SparkSession, raw_root: str) -> list[str]:
    return [v for v in list_children(spark, raw_root) if v.startswith("v=")]


def current_version(spark: SparkSession, raw_root: str, create: bool = True) -> str | None:
    """Folder of the raw table's current version (the newest), created if absent."""
    versions = _versions(spark, raw_root)
    if versions:
        return f"{raw_root.rstrip('/')}/{versions[-1]}"
    return new_version(raw_root) if create else None


def new_version(raw_root: str) -> str:
    return f"{raw_root.rstrip('/')}/{new_version_name()}"


def read_raw_table(spark: SparkSession, raw_root: str) -> DataFrame:
    """The current raw table (empty, with the raw schema, before any load)."""
    version = current_version(spark, raw_root, create=False)
    if version is None or "data" not in list_children(spark, version):
        return spark.createDataFrame([], RAW_SCHEMA)
    loaded = spark.read.schema(RAW_SCHEMA).parquet(f"{version}/data")
    if "manual" not in list_children(spark, version):
        return loaded
    return loaded.unionByName(spark.read.schema(RAW_SCHEMA).parquet(f"{version}/manual"))


def insert_into_raw(spark: SparkSession, raw_root: str, rows: DataFrame | Sequence[tuple], columns: Sequence[str]) -> DataFrame:
    """Insert rows by hand into the loaded raw table; return the table.

    They stay in a folder of their own, since readers of ``data`` follow the
    loader's file log. Starting over with :func:`reset_and_reload` leaves them out.
    """
    version = current_version(spark, raw_root)
    if "data" not in list_children(spark, version):
        raise ValueError(f"nothing has been loaded into {raw_root} yet")
    insert_rows(spark, f"{version}/manual", rows, columns)
    return read_raw_table(spark, raw_root)


def _load_into(spark: SparkSession, landing_dir: str, version: str,
               max_files_per_trigger: int | None) -> None:
    started = spark.range(1).select(F.localtimestamp()).first()[0]
    rows = with_lineage(landing_stream(spark, landing_dir, max_files_per_trigger), started)
    query = (rows.writeStream.format("parquet")
             .option("path", f"{version}/data")
             .option("checkpointLocation", f"{version}/checkpoint")
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def ingest_landing_files(spark: SparkSession, landing_dir: str, raw_root: str,
                         max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Append every landing file not loaded before to the raw table; return the table.

    Landing files are only read, never moved or changed.
    """
    _load_into(spark, landing_dir, current_version(spark, raw_root), max_files_per_trigger)
    return read_raw_table(spark, raw_root)


def reset_and_reload(spark: SparkSession, landing_dir: str, raw_root: str,
                     max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Start an empty raw table with an empty load history, then load every file again."""
    _load_into(spark, landing_dir, new_version(raw_root), max_files_per_trigger)
    return read_raw_table(spark, raw_root)
