"""Reference SQL (DuckDB dialect) for the profiling jobs, over ``taxi_trips`` as stored."""

from meterline.jobs.trips_sql import _pct

_SOURCE_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee", "cbd_congestion_fee",
]

# Stored types of taxi_trips, named as Spark names them.
_STORED_TYPES = [
    ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("Airport_fee", "double"),
    ("cbd_congestion_fee", "double"), ("source_file", "string"), ("loaded_at", "timestamp_ntz"),
]

ROWS_PER_SOURCE_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS source_month, count(*) AS row_count
FROM taxi_trips GROUP BY ROLLUP (1)
"""

RAW_TRIP_METRICS_SQL = """
WITH m AS (
    SELECT *, CAST(sign(us) * (abs(us) // 1000000) AS DOUBLE) / 60.0 AS trip_duration_min
    FROM (SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS us FROM taxi_trips)
)
SELECT * EXCLUDE (us, trip_duration_min), trip_duration_min,
       CASE WHEN trip_duration_min > 0 THEN trip_distance / (trip_duration_min / 60.0) END AS avg_speed_mph,
       CASE WHEN fare_amount > 0 THEN 100.0 * tip_amount / fare_amount END AS tip_pct,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS pickup_dow
FROM m
"""

_ANOMALIES = [
    ("fare_negative", "fare_amount < 0"),
    ("total_negative", "total_amount < 0"),
    ("tip_negative", "tip_amount < 0"),
    ("total_zero", "total_amount = 0"),
    ("distance_zero", "trip_distance = 0"),
    ("distance_over_100", "trip_distance > 100"),
    ("distance_over_1000", "trip_distance > 1000"),
    ("pickup_not_before_dropoff", "tpep_pickup_datetime >= tpep_dropoff_datetime"),
    ("duration_not_positive", "trip_duration_min <= 0"),
    ("duration_over_24h", "trip_duration_min > 1440"),
    ("passengers_zero", "passenger_count = 0"),
    ("passengers_null", "passenger_count IS NULL"),
    ("speed_over_100", "avg_speed_mph > 100"),
    ("outside_period", "tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' "
                       "OR tpep_pickup_datetime >= TIMESTAMP '2025-02-01 00:00:00'"),
]

ANOMALY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS rule, count(*) FILTER (WHERE {p}) AS row_count, "
    f"{_pct(f'count(*) FILTER (WHERE {p})', 'count(*)')} AS share_pct FROM ({RAW_TRIP_METRICS_SQL}) t"
    for n, p in _ANOMALIES)

_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
          "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]


def _cents(c: str) -> str:
    return f"CAST(round({c} * 100) AS BIGINT)"


_GAPS_SQL = f"""
SELECT *, abs(gap_c) > 1 AND gap_c IS NOT NULL AS mism
FROM (
    SELECT *, {_cents('total_amount')} - ({' + '.join(f'coalesce({_cents(p)}, 0)' for p in _PARTS)}) AS gap_c
    FROM taxi_trips
)
"""

BILLING_RECONCILIATION_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE mism) AS mismatched_rows,
       {_pct('count(*) FILTER (WHERE mism)', 'count(*)')} AS mismatch_pct
FROM ({_GAPS_SQL}) g
"""

GAP_ATTRIBUTION_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS suspect, count(*) FILTER (WHERE mism AND (gap_c = v OR gap_c = -v)) AS matched_rows,
       {_pct(f'count(*) FILTER (WHERE mism AND (gap_c = v OR gap_c = -v))', 'count(*)')} AS pct_of_rows,
       {_pct(f'count(*) FILTER (WHERE mism AND (gap_c = v OR gap_c = -v))', 'count(*) FILTER (WHERE mism)')}
           AS pct_of_mismatches
    FROM (SELECT *, coalesce({_cents(s)}, 0) AS v FROM ({_GAPS_SQL}) g0) g"""
    for s in ["congestion_surcharge", "extra"])

GAP_DISTRIBUTION_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, gap_c) AS INTEGER) AS rank,
           CAST(gap_c / 100.0 AS DECIMAL(14,2)) AS gap, count(*) AS row_count
    FROM ({_GAPS_SQL}) g WHERE gap_c IS NOT NULL AND gap_c <> 0 GROUP BY gap_c
) WHERE rank <= 10
"""

DUPLICATE_ROWS_SQL = f"""
SELECT (SELECT count(*) FROM taxi_trips) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(_SOURCE_COLUMNS)} FROM taxi_trips)) AS distinct_rows,
       (SELECT count(*) FROM taxi_trips)
       - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(_SOURCE_COLUMNS)} FROM taxi_trips)) AS duplicate_rows
"""

DUPLICATE_GROUPS_SQL = f"""
SELECT {', '.join(_SOURCE_COLUMNS)}, count(*) AS copies FROM taxi_trips
GROUP BY ALL HAVING count(*) > 1
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"{_pct(f'count(*) FILTER (WHERE \"{c}\" IS NULL)', 'count(*)')} AS null_pct FROM taxi_trips"
    for c, t in _STORED_TYPES)


def _survival(pred: str) -> str:
    kept = f"count(*) FILTER (WHERE coalesce({pred}, false))"
    return f"""
SELECT count(*) AS total_rows, {kept} AS kept_rows, count(*) - {kept} AS removed_rows,
       {_pct(kept, 'count(*)')} AS kept_pct
FROM taxi_trips
"""


FILTER_SURVIVAL_SQL = _survival(
    "fare_amount > 0 AND total_amount > 0 AND tip_amount >= 0 AND tpep_pickup_datetime < tpep_dropoff_datetime "
    "AND trip_distance BETWEEN 0.1 AND 100 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL "
    "AND passenger_count > 0")

FILTER_SURVIVAL_CONTROL_SQL = _survival(
    "fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND passenger_count IS NOT NULL "
    "AND tpep_pickup_datetime < tpep_dropoff_datetime")

_LABELS = {
    "payment_type": "CASE v WHEN 0 THEN 'Flex Fare' WHEN 1 THEN 'Carte bancaire' WHEN 2 THEN 'Espèces' "
                    "WHEN 3 THEN 'Sans frais' WHEN 4 THEN 'Litige' WHEN 5 THEN 'Inconnu' "
                    "WHEN 6 THEN 'Trajet annulé' ELSE '?' END",
    "RatecodeID": "CASE v WHEN 1 THEN 'Standard' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' "
                  "WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Négocié' WHEN 6 THEN 'Trajet groupé' "
                  "WHEN 99 THEN 'Null/inconnu' ELSE '?' END",
    "VendorID": "CASE v WHEN 1 THEN 'Creative Mobile' WHEN 2 THEN 'Curb Mobility' "
                "WHEN 6 THEN 'Myle Technologies' WHEN 7 THEN 'Helix' ELSE '?' END",
    "store_and_fwd_flag": "'?'",
}

VALUE_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(v AS VARCHAR) AS value, {label} AS label, count(*) AS row_count,
       {_pct('count(*)', f'(SELECT count(*) FROM taxi_trips)')} AS share_pct
    FROM (SELECT {c} AS v FROM taxi_trips) GROUP BY v"""
    for c, label in _LABELS.items())

TOP_PICKUP_ZONES_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, PULocationID NULLS LAST) AS INTEGER) AS rank,
           CAST(PULocationID AS BIGINT) AS PULocationID, count(*) AS row_count,
           {_pct('count(*)', '(SELECT count(*) FROM taxi_trips)')} AS share_pct
    FROM taxi_trips GROUP BY PULocationID
) WHERE rank <= 10
"""

TEMPORAL_VOLUME_SQL = """
SELECT 'hour' AS dimension, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS bucket, count(*) AS row_count
FROM taxi_trips GROUP BY 2
UNION ALL
SELECT 'iso_weekday', CAST(isodow(tpep_pickup_datetime) AS INTEGER), count(*) FROM taxi_trips GROUP BY 2
"""

_DESCRIBED = ["trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount", "passenger_count",
              "trip_duration_min", "avg_speed_mph"]


def _describe(col: str) -> str:
    def q(p: float) -> str:
        return (f"(SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS rn FROM vals_{col}) "
                f"WHERE rn = (SELECT CAST(ceil({p} * count(*)) AS BIGINT) FROM vals_{col}))")
    return f"""
SELECT '{col}' AS column_name, count({col}) AS count, count(*) - count({col}) AS null_count,
       avg({col}) AS mean, stddev_samp({col}) AS std, CAST(min({col}) AS DOUBLE) AS min,
       {q(0.25)} AS q25, {q(0.5)} AS q50, {q(0.75)} AS q75, CAST(max({col}) AS DOUBLE) AS max
FROM metrics"""


DESCRIBE_NUMERIC_SQL = (
    f"WITH metrics AS ({RAW_TRIP_METRICS_SQL}), "
    + ", ".join(f"vals_{c} AS (SELECT CAST({c} AS DOUBLE) AS v FROM metrics WHERE {c} IS NOT NULL)"
                for c in _DESCRIBED)
    + " " + " UNION ALL ".join(_describe(c) for c in _DESCRIBED))

HISTOGRAM_SQL = """
WITH kept AS (
    SELECT 'trip_distance' AS column_name, trip_distance AS v FROM taxi_trips WHERE trip_distance BETWEEN 0 AND 30
    UNION ALL
    SELECT 'total_amount', total_amount FROM taxi_trips WHERE total_amount BETWEEN -10 AND 100
),
b AS (SELECT column_name, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 60.0 AS w FROM kept GROUP BY 1),
c AS (
    SELECT k.column_name,
           CASE WHEN b.w = 0 THEN 1 ELSE least(CAST(floor((k.v - b.lo) / b.w) AS INTEGER) + 1, 60) END AS bin,
           count(*) AS n
    FROM kept k JOIN b USING (column_name) GROUP BY 1, 2
)
SELECT b.column_name, CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper,
       coalesce(c.n, 0) AS row_count
FROM b CROSS JOIN (SELECT range AS bin FROM range(1, 61)) g
LEFT JOIN c ON c.column_name = b.column_name AND c.bin = g.bin
"""
