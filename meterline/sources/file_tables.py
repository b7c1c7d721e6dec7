"""Raw and enriched trips kept by source file, so that a corrected file replaces its old rows.

A monthly file may be delivered again with corrections, or arrive damaged and be
sent anew. Every load writes the rows of its files to new folders, one for each
file, in the raw and in the enriched table. A snapshot, one small file with a
line per source file, says which load holds the rows of which file. The load ends by
writing the next snapshot. Readers follow the newest one, so both tables change in
one step, and a load that stops midway changes nothing: its folders are never read.

What is replaced depends on the source file alone; a late trip stays with its file.
Nothing is shuffled: a task writes the rows of the files it reads. Two loads at a time
are safe, since the second finds its snapshot's number taken and fails.

Layout under a root folder: `raw/load=<id>/source_file=<name>/`, likewise `int/`, and
`snapshots/<number>.json`. Replaced folders are left in place for the operator to archive.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterline.operators.enrich import int_trip_metrics
from meterline.operators.staging import stg_trips
from meterline.schemas import LANDING_READ_SCHEMA, RAW_SCHEMA
from meterline.sources.audit import MONTH_FILE, landing_file_audit, list_landing_files
from meterline.sources.landing import with_lineage
from meterline.sources.sinks import list_children, move_new, new_version_name, read_text, write_partitioned, write_text

RAW, ENRICHED = "raw", "int"


def snapshot(spark: SparkSession, root: str) -> tuple[int, dict[str, dict]]:
    """Number and content of the newest snapshot: what is known of each source file."""
    numbers = [name for name in list_children(spark, f"{root}/snapshots") if name.endswith(".json") and name[0].isdigit()]
    if not numbers:
        return 0, {}
    return int(numbers[-1].split(".")[0]), json.loads(read_text(spark, f"{root}/snapshots/{numbers[-1]}"))


def commit(spark: SparkSession, root: str, number: int, files: dict[str, dict]) -> None:
    """Make this the snapshot that readers follow."""
    draft = f"{root}/snapshots/_{new_version_name()}"
    write_text(spark, draft, json.dumps(files, indent=0))
    if not move_new(spark, draft, f"{root}/snapshots/{number:08d}.json"):
        raise RuntimeError(f"another load has changed the tables under {root}; run this one again")


def _schema(spark: SparkSession, table: str) -> StructType:
    empty = spark.createDataFrame([], RAW_SCHEMA)
    return (empty if table == RAW else int_trip_metrics(stg_trips(empty))).schema


def _rows_of_loads(spark: SparkSession, root: str, table: str, loads: list[str]) -> DataFrame:
    """All that the given loads wrote, with the load in a column."""
    base, schema = f"{root}/{table}", _schema(spark, table)
    reader = spark.read.schema(StructType([*schema, StructField("load", StringType())])).option("basePath", base)
    return reader.parquet(*[f"{base}/load={load}" for load in loads])


def read_files(spark: SparkSession, root: str, table: str = ENRICHED) -> DataFrame:
    """The current rows of the raw or the enriched table; empty before the first load."""
    by_load: dict[str, list[str]] = {}
    for name, known in snapshot(spark, root)[1].items():
        by_load.setdefault(known["load"], []).append(name)
    schema = _schema(spark, table)
    if not by_load:
        return spark.createDataFrame([], schema)
    # A condition on folder names only: replaced folders are not read.
    current = reduce(lambda a, b: a | b, [(F.col("load") == load) & F.col("source_file").isin(names) for load, names in by_load.items()])
    return _rows_of_loads(spark, root, table, sorted(by_load)).where(current).select(*schema.names)


def replace_files(rows: DataFrame, root: str, delivered: dict[str, dict] | None = None) -> dict[str, dict]:
    """Put these raw rows in the place of what both tables hold of their source files.

    `delivered` names the files, with what is to be remembered of each; files named
    there that have no rows are emptied. Without it they are those that the rows
    name. Returns the new snapshot's entries for them.
    """
    spark, load = rows.sparkSession, new_version_name().removeprefix("v=")
    number, files = snapshot(spark, root)
    write_partitioned(rows, f"{root}/{RAW}/load={load}", "source_file")
    written = _rows_of_loads(spark, root, RAW, [load]).drop("load")
    write_partitioned(int_trip_metrics(stg_trips(written)), f"{root}/{ENRICHED}/load={load}", "source_file")
    counts = dict(written.groupBy("source_file").count().collect())  # a row per file
    if None in counts:
        raise ValueError("every row must name its source file")
    taken = {name: {**(delivered or {}).get(name, {}), "load": load, "rows": counts.get(name, 0)} for name in {*counts, *(delivered or {})}}
    commit(spark, root, number + 1, {**files, **taken})
    return taken


def delivered_files(spark: SparkSession, landing_dir: str, root: str, manifest: DataFrame | None = None) -> dict[str, dict]:
    """Monthly files in the folder that were not loaded yet, or differ in size or time from what was loaded.

    With a manifest of expected sizes only sound files count (see `landing_file_audit`).
    A damaged one is looked at again when it comes anew, however old it is.
    """
    listing = list_landing_files(spark, landing_dir).where(F.col("path").rlike(MONTH_FILE))
    if manifest is not None:
        sound = landing_file_audit(manifest, listing).where("status = 'ok'").select(F.format_string("%04d-%02d", "year", "month").alias("month"))
        month = F.concat_ws("-", F.regexp_extract("path", MONTH_FILE, 1), F.regexp_extract("path", MONTH_FILE, 2))
        listing = listing.join(sound, month == F.col("month"), "left_semi")
    known, found = snapshot(spark, root)[1], {}
    for path, modified, length in listing.select("path", F.col("modificationTime").cast("string"), "length").collect():
        entry = {"modified": modified, "bytes": length}
        name = path.rsplit("/", 1)[-1]
        if entry.items() - known.get(name, {}).items():
            found[name] = {**entry}
    return found


def load_deliveries(spark: SparkSession, landing_dir: str, root: str, manifest: DataFrame | None = None) -> list[str]:
    """Load new and corrected monthly files into both tables; returns their names.

    Landing files are only read. A run without new deliveries changes nothing.
    """
    found = delivered_files(spark, landing_dir, root, manifest)
    if found:
        started = spark.range(1).select(F.localtimestamp()).first()[0]
        rows = spark.read.schema(LANDING_READ_SCHEMA).parquet(*[f"{landing_dir.rstrip('/')}/{name}" for name in sorted(found)])
        replace_files(with_lineage(rows, started), root, found)
    return sorted(found)


def load_checked_files(spark: SparkSession, landing_dir: str, root: str, manifest: DataFrame) -> DataFrame:
    """Load the sound files of the folder, and account for every expected month.

    year, month, status (`ok`, `absent_or_empty` or `size_mismatch`, as the folder is
    now) and loaded_rows, those of the month's file in the raw table after the load.
    """
    status = landing_file_audit(manifest, list_landing_files(spark, landing_dir)).select("year", "month", "status").collect()
    load_deliveries(spark, landing_dir, root, manifest)
    known = snapshot(spark, root)[1]
    rows = [(y, m, s, known.get(f"yellow_tripdata_{y:04d}-{m:02d}.parquet", {}).get("rows", 0)) for y, m, s in status]
    return spark.createDataFrame(rows, "year int, month int, status string, loaded_rows bigint")
