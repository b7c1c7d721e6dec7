"""From landing folder and zone seed to published marts in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.build import run_build
from meterline.sources.landing import ingest_landing_files
from meterline.sources.lookup import load_zone_lookup

TOTALS_SCHEMA = "layer string, row_count bigint, trip_count bigint, total_revenue decimal(22,2), status string"


def trip_totals(table: DataFrame) -> tuple:
    """Trips and revenue of a layer: counted where a row is a trip, summed where it stands for many."""
    volume = next((F.sum(c) for c in ("trip_count", "total_trips") if c in table.columns), F.count("*"))
    revenue = next((F.sum(c) for c in ("total_amount", "total_revenue") if c in table.columns), F.lit(None))
    return tuple(table.agg(volume, revenue.cast("decimal(22,2)")).first())


def refresh_marts(spark: SparkSession, landing_dir: str, zones_csv: str, root: str) -> DataFrame:
    """Load new monthly files and the zones, then build, check and publish every layer under ``root``.

    One row per layer with its status, rows, trips and revenue. Files loaded
    before are skipped, so a run without new files gives the same rows again. If
    a layer fails its checks, what was published before stays in place.
    """
    raw = ingest_landing_files(spark, landing_dir, f"{root.rstrip('/')}/raw")
    report, tables = run_build(raw, load_zone_lookup(spark, zones_csv, root), root)
    rows = []
    for layer in report.collect():
        trips, revenue = (None, None) if layer.layer == "zones" or layer.status == "skipped" else trip_totals(tables[layer.layer])
        rows.append((layer.layer, layer.row_count, trips, revenue, layer.status))
    return spark.createDataFrame(rows, TOTALS_SCHEMA)
