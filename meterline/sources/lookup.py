"""Loading the zone lookup from its CSV seed with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterline.operators.quality import Check, evaluate_checks
from meterline.schemas import ZONES_SCHEMA
from meterline.sources.sinks import materialize_table, publish_version

ZONE_CHECKS = [Check("zones", "LocationID", "unique"), Check("zones", "LocationID", "not_null")]


class LookupCheckError(ValueError):
    """The lookup failed an error-level check and was not published."""


def load_csv_lookup(spark: SparkSession, path: str, schema: StructType = ZONES_SCHEMA) -> DataFrame:
    """A quoted CSV with a header row, read with declared types.

    Text is kept exactly (no trimming); only an empty field is NULL, so a
    literal ``N/A`` stays a string. CRLF and LF line ends are both accepted.
    """
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("encoding", "UTF-8").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path))


def load_zone_lookup(spark: SparkSession, csv_path: str, root: str) -> DataFrame:
    """Load the zone seed, check its key, and publish it in the staging layer."""
    zones = load_csv_lookup(spark, csv_path)
    table, path = materialize_table(zones, root, "staging", "taxi_zone_lookup", publish=False)
    failing = evaluate_checks({"zones": table}, ZONE_CHECKS).filter("failures > 0").collect()
    if failing:
        raise LookupCheckError(f"zone lookup failed checks: {[r.asDict() for r in failing]}")
    publish_version(spark, path)
    return table
