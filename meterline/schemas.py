"""Table schemas and column lists of the trip workload."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# Money columns of a trip record, in file order.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
    "Airport_fee", "cbd_congestion_fee",
]

# The parts that should add up to total_amount.
FARE_PARTS = [c for c in MONEY_COLUMNS if c != "total_amount"]

# The raw table: source names kept, integers widened to bigint, money exact.
RAW_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    *[T.StructField(c, MONEY) for c in MONEY_COLUMNS],
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LINEAGE_COLUMNS = ["source_file", "loaded_at"]

# The twenty columns a monthly file carries (lineage is added at load).
SOURCE_COLUMNS = [f.name for f in RAW_SCHEMA.fields if f.name not in LINEAGE_COLUMNS]

# Read schema for landing files: every column at its widest file type, so one
# declared schema reads int32 and int64 files alike and money stays a double
# until it is cast. Names match the files ignoring case.
LANDING_READ_SCHEMA = T.StructType([
    T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, T.DecimalType) else f.dataType)
    for f in RAW_SCHEMA.fields if f.name not in LINEAGE_COLUMNS
])

# Zone lookup as declared for the CSV seed.
ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Staging renames; every other raw column keeps its name.
STAGING_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "Airport_fee": "airport_fee",
}

# Numeric columns summarised by the profile.
DESCRIBED_COLUMNS = [
    "trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
    "passenger_count", "trip_duration_min", "avg_speed_mph",
]
