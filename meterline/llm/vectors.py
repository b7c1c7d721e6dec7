"""Vector columns with whole-number components, whose sums and products are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed_point(vector: str | Column, scale: int) -> Column:
    """The vector in steps of 1/scale, rounded down; null if it is null or holds null or non-finite components."""
    values = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is larger than infinity
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale)))


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has components, none of them null, and the most frequent length."""
    good = rows.where(F.size(vector) > 0).where(~F.exists(vector, lambda x: x.isNull()))
    top = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.where(F.size(vector) == (top[0] if top else 0))
