"""Joins of facts to a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dimension_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "left") -> DataFrame:
    """Join ``facts`` to ``dim`` on ``fact_key = dim_key``, dropping ``dim_key``.

    Spark broadcasts the dimension if its size in bytes is within
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
    """
    joined = facts.join(dim, facts[fact_key] == dim[dim_key], how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined
    return joined.drop(dim[dim_key])
