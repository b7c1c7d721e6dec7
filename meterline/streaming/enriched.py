"""Keeping the enriched trip table current as monthly files land.

A file-source stream over the landing folder runs every new file through the
staging rules and the enrichment (both are row-wise, so they stream as they
are) and appends the rows to a Parquet file sink laid out by pickup month. The checkpoint records the
files already read and the sink's log the batches already committed, so the
job can stop and restart at any point without losing or repeating a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.enrich import (
    MONTH_PARTITION, int_trip_metrics, with_month_partition, without_month_partition,
)
from meterline.operators.staging import stg_trips
from meterline.sources.landing import FILES_PER_BATCH, landing_stream, with_lineage
from meterline.sources.sinks import partitions_kept_open


def enriched_stream(spark: SparkSession, landing_dir: str,
                    max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Streaming enriched trips from the landing folder (not started)."""
    raw = with_lineage(landing_stream(spark, landing_dir, max_files_per_trigger))
    return int_trip_metrics(stg_trips(raw))


def stream_enriched_trips(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Process every file that has landed since the last run, then return the table."""
    rows = with_month_partition(enriched_stream(spark, landing_dir, max_files_per_trigger))
    with partitions_kept_open(spark):  # a query keeps the settings that it started with
        query = (rows.writeStream.partitionBy(MONTH_PARTITION)
                 .format("parquet").option("path", table_dir)
                 .option("checkpointLocation", checkpoint_dir)
                 .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_enriched_table(spark, table_dir)


def read_enriched_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The streamed table (laid out by pickup month) with the enriched columns."""
    return without_month_partition(spark.read.parquet(table_dir))

