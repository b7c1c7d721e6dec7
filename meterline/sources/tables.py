"""Reading the workload's tables and conforming raw trips to the raw schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.exprs import resolve_column
from meterline.schemas import RAW_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def conform_raw(df: DataFrame) -> DataFrame:
    """Conform trip rows to the raw table: match names ignoring case, cast types.

    Integers become bigint, money becomes decimal(12,2) (a failing cast raises
    under ANSI mode rather than silently losing a value) and a column the input
    lacks is NULL. The output has exactly the raw columns, in order.
    """
    cols = []
    for field in RAW_SCHEMA.fields:
        found = resolve_column(df, field.name)
        src = F.col(found) if found is not None else F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip table (``taxi_trips``) with the raw schema's types."""
    return conform_raw(read_table(spark, tables_dir, "taxi_trips"))


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")
