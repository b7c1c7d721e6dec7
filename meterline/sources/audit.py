"""Landing folder checks: file audit against the manifest, schema drift, relaxed union."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.sinks import path_exists

MONTH_FILE = r"/yellow_tripdata_(\d{4})-(\d{2})\.parquet$"


def list_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Path, modification time and length of every file in the folder.

    Only file metadata is read (the content column is never selected). Empty
    files are not listed by this source, which the audit reports as absent.
    """
    return (spark.read.format("binaryFile").load(landing_dir)
            .select("path", "modificationTime", "length"))


def landing_file_audit(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Status per expected month: ``ok``, ``absent_or_empty`` or ``size_mismatch``.

    A month's file is the listed path ending exactly in
    ``/yellow_tripdata_YYYY-MM.parquet``; temporary files, renamed copies and
    markers are ignored. An expected size of 0 skips the size check.
    """
    files = (listing.select(
        F.regexp_extract("path", MONTH_FILE, 1).alias("y"), F.regexp_extract("path", MONTH_FILE, 2).alias("m"),
        "path", "length")
        .filter(F.col("y") != "")
        .groupBy(F.col("y").cast("int").alias("year"), F.col("m").cast("int").alias("month"))
        .agg(F.min_by("length", "path").alias("actual_bytes")))
    joined = manifest.join(files, ["year", "month"], "left")
    actual, expected = F.col("actual_bytes"), F.col("expected_bytes")
    status = (F.when(actual.isNull() | (actual == 0), "absent_or_empty")
              .when((expected > 0) & (expected != actual), "size_mismatch")
              .otherwise("ok"))
    return (joined.select(F.col("year").cast("int"), F.col("month").cast("int"),
                          expected.cast("bigint").alias("expected_bytes"),
                          actual.cast("bigint").alias("actual_bytes"), status.alias("status"))
            .orderBy("year", "month"))


def audit_status_counts(audit: DataFrame) -> DataFrame:
    """Number of expected months per status."""
    return audit.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("months")).orderBy("status")


def monthly_file_paths(landing_dir: str, years, months=range(1, 13)) -> list[str]:
    """Paths of the monthly files for the chosen years and months."""
    base = landing_dir.rstrip("/")
    return [f"{base}/yellow_tripdata_{y:04d}-{m:02d}.parquet" for y in years for m in months]


def scan_monthly_parquet(spark: SparkSession, landing_dir: str, years, months=range(1, 13)) -> DataFrame:
    """Rows of the chosen monthly files, each tagged with its file's month.

    ``source_month`` is the month in the file name, not the trip's own month
    (files hold stray dates). Files with different column sets are unioned by
    name, absent columns NULL. Months without a file are skipped.
    """
    present = [p for p in monthly_file_paths(landing_dir, years, months) if path_exists(spark, p)]
    if not present:
        raise FileNotFoundError(f"no monthly file for the chosen months under {landing_dir}")
    return union_relaxed(spark, present)


def file_month(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name[len("yellow_tripdata_"):len("yellow_tripdata_") + 7]


def file_schemas(spark: SparkSession, paths: Sequence[str],
                 max_parallel: int = 16) -> dict[str, list[tuple[str, str]]]:
    """Column names and types of each file, read from the Parquet footers.

    One footer read per file, several at a time: the driver touches metadata
    only, never rows.
    """
    def schema_of(path: str) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(path).schema.fields]

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(paths)))) as pool:
        return dict(zip(paths, pool.map(schema_of, paths)))


def canonical_names(schemas: dict[str, list[tuple[str, str]]]) -> dict[str, str]:
    """Lower-cased name -> the spelling most files use (first seen wins a tie)."""
    spellings: dict[str, Counter] = {}
    first_seen: dict[str, int] = {}
    order = 0
    for cols in schemas.values():
        for name, _ in cols:
            key = name.lower()
            spellings.setdefault(key, Counter())[name] += 1
            if (key, name) not in first_seen:
                first_seen[(key, name)] = order
                order += 1
    return {k: max(c, key=lambda n: (c[n], -first_seen[(k, n)])) for k, c in spellings.items()}


def schema_drift(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Per file month: column count and the columns (ignoring case) some file has and it lacks.

    Works on the footer metadata as ``(month, column)`` rows: the set of all
    columns is one small aggregate, attached to every month by a constant-key
    broadcast join, and the missing ones are an array difference.
    """
    schemas = file_schemas(spark, paths)
    canon = canonical_names(schemas)
    rows = [(file_month(p), n.lower()) for p, cols in schemas.items() for n, _ in cols]
    pairs = spark.createDataFrame(rows, "source_month string, key string")
    spelling = spark.createDataFrame(list(canon.items()), "key string, column_name string")
    present = (pairs.groupBy("source_month")
               .agg(F.count(F.lit(1)).cast("int").alias("column_count"), F.collect_set("key").alias("keys"))
               .withColumn("__k", F.lit(1)))
    everything = (spelling.agg(F.collect_set("key").alias("all_keys"),
                               F.map_from_entries(F.collect_list(F.struct("key", "column_name"))).alias("spelling"))
                  .withColumn("__k", F.lit(1)))
    joined = present.join(F.broadcast(everything), "__k")
    missing = F.array_sort(F.transform(F.array_except("all_keys", "keys"), lambda k: F.col("spelling")[k]))
    return (joined.select("source_month", "column_count", missing.alias("missing_columns"))
            .orderBy("source_month"))


def union_relaxed(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All rows of all files by column name (ignoring case), absent columns NULL, types widened.

    Files with the same schema are read together in one scan; the scans are
    then unioned by name, which widens numeric types as needed.
    """
    schemas = file_schemas(spark, paths)
    canon = canonical_names(schemas)
    groups: dict[tuple, list[str]] = {}
    for p in sorted(paths):
        groups.setdefault(tuple(schemas[p]), []).append(p)
    order: list[str] = []
    for p in sorted(paths):
        for name, _ in schemas[p]:
            if canon[name.lower()] not in order:
                order.append(canon[name.lower()])
    result = None
    for schema, files in groups.items():
        part = spark.read.parquet(*files)
        part = part.select(*[F.col(n).alias(canon[n.lower()]) for n, _ in schema],
                           F.regexp_extract(F.col("_metadata.file_name"), r"(\d{4}-\d{2})", 1).alias("source_month"))
        result = part if result is None else result.unionByName(part, allowMissingColumns=True)
    return result.select(*order, "source_month")
