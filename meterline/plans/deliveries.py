"""Marts kept in step with monthly files that may be delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.incremental import rebuild_marts
from meterline.sources.file_tables import load_deliveries, read_files, snapshot
from meterline.sources.sinks import published_record


def refresh_from_deliveries(spark: SparkSession, landing_dir: str, root: str, zones: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Load new and corrected files, rebuild the marts in full, and return the enriched trips.

    Each mart records the snapshot that it was built from. A run that finds one
    behind, because an earlier run stopped after loading, rebuilds them as well.
    """
    load_deliveries(spark, landing_dir, root, manifest)
    trips, number = read_files(spark, root), snapshot(spark, root)[0]
    marts = ("daily_summary", "hourly_patterns", "zone_analysis")
    if any((published_record(spark, root, "final", name) or {}).get("snapshot") != number for name in marts):
        rebuild_marts(trips, zones, root, {"snapshot": number})
    return trips
