"""The full build: zones, staging, enriched table and marts, checked layer by layer.

Layers are built in dependency order. After a layer is built its declared
checks run (one fused aggregation per table); a layer is built only when every
layer it depends on ended without an error-level failure. Staging is a view;
the enriched table and the marts are written as new versions and published
only after their own checks pass, so the previous versions keep serving until
then and a failing build never replaces them.

The enriched table is written once and read back by the three marts, so the
raw rows are cleaned and enriched a single time per build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import enrich, marts, quality, staging
from meterline.plans.layers import PUBLISHED, source_state
from meterline.session import warehouse_root, work_root
from meterline.sources.sinks import materialize_view, new_version_path, publish_version
from meterline.sources.tables import read_raw_trips, read_zones

BUILD_ORDER = ["raw", "zones", "stg", "int", "daily_summary", "hourly_patterns", "zone_analysis"]
DEPENDS_ON = {
    "raw": [], "zones": [], "stg": ["raw"], "int": ["stg"],
    "daily_summary": ["int"], "hourly_patterns": ["int"], "zone_analysis": ["int", "zones"],
}
REPORT_SCHEMA = "layer string, row_count bigint, error_checks bigint, warn_checks bigint, status string"


def _layer_checks(layer: str, tables: dict[str, DataFrame], checks: list[quality.Check],
                  known: dict[quality.Check, int]) -> tuple[int, int, int]:
    """(rows, failing error checks, failing warn checks) of one layer, from one fused pass."""
    mine = [c for c in checks if c.table == layer]
    rows = quality.evaluate_checks(tables, mine or [quality.Check(layer, "*", "none")], count_rows=True, known=known)
    rows = rows.filter((F.col("failures") > 0) | (F.col("check_kind") == "row_count")).collect()
    count = next(r.failures for r in rows if r.check_kind == "row_count")
    errors = sum(1 for r in rows if r.status == quality.ERROR)
    warns = sum(1 for r in rows if r.status == quality.WARN)
    return count, errors, warns


def run_build(raw: DataFrame, zones: DataFrame, root: str,
              checks: list[quality.Check] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build and check every layer; returns the per-layer report and the built tables."""
    spark = raw.sparkSession
    checks = checks if checks is not None else quality.default_checks()
    tables: dict[str, DataFrame] = {}
    status: dict[str, str] = {}
    report, state = [], None

    def build(layer: str) -> DataFrame:
        if layer == "raw":
            return raw
        if layer == "zones":
            return zones
        if layer == "stg":
            return materialize_view(staging.stg_trips(raw), "stg_yellow_taxi_trips")
        if layer == "int":
            return enrich.int_trip_metrics(tables["stg"])
        if layer == "daily_summary":
            return marts.daily_summary(tables["int"])
        if layer == "hourly_patterns":
            return marts.hourly_patterns(tables["int"])
        return marts.zone_analysis(tables["int"], tables["zones"])

    for layer in BUILD_ORDER:
        if any(status.get(dep) in ("error", "skipped") for dep in DEPENDS_ON[layer]):
            status[layer] = "skipped"
            report.append((layer, None, 0, 0, "skipped"))
            continue
        df, path, known = build(layer), None, {}
        if layer in PUBLISHED:
            path = new_version_path(root, *PUBLISHED[layer])
            by_month = [enrich.MONTH_PARTITION] if layer == "int" else None
            counts, known = quality.write_checked(enrich.with_month_partition(df) if by_month else df, path, [c for c in checks if c.table == layer], by_month)
            df = enrich.without_month_partition(spark.read.parquet(path))
        tables[layer] = df
        count, errors, warns = _layer_checks(layer, tables, checks, known)
        status[layer] = "error" if errors else ("warn" if warns else "pass")
        if path is not None and not errors:
            state = state or source_state(raw, zones)
            publish_version(spark, path, {**counts, **state})
        report.append((layer, count, errors, warns, status[layer]))
    return spark.createDataFrame(report, REPORT_SCHEMA), tables


def build_trip_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the checked build over ``taxi_trips`` and ``taxi_zones``; one report row per layer."""
    report, _ = run_build(read_raw_trips(spark, tables_dir), read_zones(spark, tables_dir), warehouse_root(spark, tables_dir))
    return report


def quality_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared checks over every layer, each layer built regardless of failures.

    The enriched table is written once and its row checks run while it is; so do
    those of staging, whose columns it holds (enrichment adds columns, never drops
    or repeats a row). The marts are written too, so that checks of whole columns
    read a few hundred rows.
    """
    raw, zones = read_raw_trips(spark, tables_dir), read_zones(spark, tables_dir)
    checks, known = quality.default_checks(), {}

    def written(table: DataFrame, *layers: str) -> DataFrame:
        path = new_version_path(work_root(spark), "checked", layers[-1])
        known.update(quality.write_checked(table, path, [c for c in checks if c.table in layers])[1])
        return spark.read.parquet(path)

    stg = staging.stg_trips(raw)
    enriched = written(enrich.int_trip_metrics(stg), "stg", "int")
    tables = {
        "raw": raw, "zones": zones, "stg": enriched.select(*stg.columns), "int": enriched,
        "daily_summary": written(marts.daily_summary(enriched), "daily_summary"),
        "hourly_patterns": written(marts.hourly_patterns(enriched), "hourly_patterns"),
        "zone_analysis": written(marts.zone_analysis(enriched, zones), "zone_analysis"),
    }
    return quality.quality_suite(tables, checks, known)
