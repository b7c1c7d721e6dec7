"""Landing-folder jobs over the manifest and listing tables, taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.audit import audit_status_counts
from meterline.sources.audit import landing_file_audit as audit
from meterline.sources.tables import read_table


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each expected monthly file against the folder listing."""
    return audit(read_table(spark, tables_dir, "landing_manifest"), read_table(spark, tables_dir, "landing_files"))


def landing_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of expected months per audit status."""
    return audit_status_counts(landing_file_audit(spark, tables_dir))
