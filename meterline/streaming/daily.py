"""Maintaining the daily summary as landing files stream in.

The stream keeps, per pickup date, the additive state of the daily mart (trip
count and exact sums) in Spark's state store. No watermark is set: a late row
(a pickup in an earlier month than its file) still updates its own date, and
the state holds one small row per calendar date, so it stays bounded.

Each micro-batch emits the complete state, which ``foreachBatch`` writes as a
new snapshot folder named by the batch id; the newest committed snapshot is
the current mart. Averages and roundings are applied on read with the same
code as the batch mart, so the final state equals the batch result exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.marts import daily_from_sums, daily_sums
from meterline.sources.sinks import list_children, path_exists
from meterline.sources.landing import FILES_PER_BATCH
from meterline.streaming.enriched import enriched_stream


def _snapshot_writer(state_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A retried batch writes a second folder with identical content; the
        # reader takes the newest batch id with a committed snapshot.
        batch.write.mode("errorifexists").parquet(
            f"{state_dir.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
    return write


def latest_snapshot(spark: SparkSession, state_dir: str) -> str | None:
    for name in reversed([n for n in list_children(spark, state_dir) if n.startswith("batch=")]):
        path = f"{state_dir.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def streaming_daily_summary(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Fold every newly landed file into the daily state, then return the daily mart."""
    sums = daily_sums(enriched_stream(spark, landing_dir, max_files_per_trigger))
    query = (sums.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(_snapshot_writer(state_dir))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_daily_summary(spark, state_dir)


def read_daily_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    snapshot = latest_snapshot(spark, state_dir)
    if snapshot is None:
        empty = spark.createDataFrame(
            [], "trip_date date, trip_count bigint, sum_distance_u bigint, sum_revenue_c bigint, sum_tip_c bigint")
        return daily_from_sums(empty)
    return daily_from_sums(spark.read.parquet(snapshot))
