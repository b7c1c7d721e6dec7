"""Small hand-built raw trip rows for unit tests (made-up trips, not real records)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meterline.schemas import RAW_SCHEMA

FIELDS = [f.name for f in RAW_SCHEMA.fields]
MONEY = {"fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
         "total_amount", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"}

BASE = {
    "VendorID": 2, "tpep_pickup_datetime": "2024-05-01 10:00:00", "tpep_dropoff_datetime": "2024-05-01 10:20:00",
    "passenger_count": 1, "trip_distance": 3.0, "RatecodeID": 1, "store_and_fwd_flag": "N",
    "PULocationID": 1, "DOLocationID": 2, "payment_type": 1, "fare_amount": "15.00", "extra": "1.00",
    "mta_tax": "0.50", "tip_amount": "3.00", "tolls_amount": "0.00", "improvement_surcharge": "1.00",
    "total_amount": "23.00", "congestion_surcharge": "2.50", "Airport_fee": "0.00", "cbd_congestion_fee": None,
    "source_file": "yellow_tripdata_2024-05.parquet", "loaded_at": "2024-06-03 04:00:00",
}


def _value(name, v):
    if v is None:
        return None
    if name in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "loaded_at"):
        return dt.datetime.fromisoformat(v) if isinstance(v, str) else v
    if name in MONEY:
        return Decimal(str(v))
    if name == "trip_distance":
        return float(v)
    return v


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw-schema rows: each dict overrides fields of a valid base trip."""
    data = [tuple(_value(n, {**BASE, **r}[n]) for n in FIELDS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)
