"""Appending caller-given rows to a raw trip table by column list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.exprs import resolve_column
from meterline.schemas import RAW_SCHEMA
from meterline.sources.sinks import list_children


def insert_rows(spark: SparkSession, table_dir: str, rows: DataFrame | Sequence[tuple],
                columns: Sequence[str]) -> DataFrame:
    """Append rows naming ``columns`` to the raw table at ``table_dir``; return the table.

    ``rows`` is a DataFrame with those columns or a list of value tuples in
    their order. Columns are matched to the raw schema ignoring case and cast to
    its types; an omitted ``loaded_at`` takes the insert time (one value for the
    whole statement) and any other omitted column is NULL. Nothing is filtered.
    The table is only ever appended to.
    """
    if isinstance(rows, DataFrame):
        given = rows.select(*columns)
    else:
        given = spark.createDataFrame(list(rows), schema=list(columns))
    cols = []
    for field in RAW_SCHEMA.fields:
        found = resolve_column(given, field.name)
        if found is not None:
            src = F.col(found)
        elif field.name == "loaded_at":
            src = F.localtimestamp()
        else:
            src = F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    if "_spark_metadata" in list_children(spark, table_dir):
        raise ValueError(f"{table_dir} is written by a stream; its readers would not see inserted rows")
    given.select(*cols).write.mode("append").parquet(table_dir)
    return spark.read.schema(RAW_SCHEMA).parquet(table_dir)
