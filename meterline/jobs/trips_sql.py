"""Reference SQL (DuckDB dialect) for the staging, enrichment and mart jobs.

Each constant states, over the raw tables registered as views under their
names (``taxi_trips``, ``taxi_zones``), what the job of the same name returns.
The tests run them in DuckDB and compare with the Spark jobs. Roundings are
written in integer arithmetic (cents and hundredths) so that "half away from
zero on exact decimals" is stated without any floating-point step.
"""

# Cleaned trips: the staging filter and projection.
STAGING_TRIPS_SQL = """
SELECT CAST(VendorID AS BIGINT) AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       CAST(CASE WHEN passenger_count IS NULL OR passenger_count = 0 THEN 1 ELSE passenger_count END AS BIGINT)
           AS passenger_count,
       trip_distance,
       CAST(RatecodeID AS BIGINT) AS rate_code_id,
       store_and_fwd_flag,
       CAST(PULocationID AS BIGINT) AS pu_location_id,
       CAST(DOLocationID AS BIGINT) AS do_location_id,
       CAST(payment_type AS BIGINT) AS payment_type,
       CAST(fare_amount AS DECIMAL(12,2)) AS fare_amount,
       CAST(extra AS DECIMAL(12,2)) AS extra,
       CAST(mta_tax AS DECIMAL(12,2)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(12,2)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(12,2)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(12,2)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
       CAST(congestion_surcharge AS DECIMAL(12,2)) AS congestion_surcharge,
       CAST(Airport_fee AS DECIMAL(12,2)) AS airport_fee,
       CAST(cbd_congestion_fee AS DECIMAL(12,2)) AS cbd_congestion_fee,
       source_file,
       loaded_at,
       CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'Curb Mobility'
            WHEN 6 THEN 'Myle Technologies' WHEN 7 THEN 'Helix' ELSE 'Autre/Inconnu' END AS vendor_libelle,
       CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
            WHEN 99 THEN 'Null/unknown' ELSE 'Inconnu' END AS rate_code_libelle,
       CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
            ELSE 'Autre' END AS payment_libelle
FROM taxi_trips
WHERE fare_amount > 0 AND total_amount > 0 AND tip_amount >= 0
  AND trip_distance > 0 AND trip_distance < 100
  AND tpep_pickup_datetime < tpep_dropoff_datetime
  AND date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 300
  AND (RatecodeID BETWEEN 1 AND 6 OR RatecodeID = 99 OR RatecodeID IS NULL)
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'
"""

# Enriched trips. Helper columns hold integers: duration in hundredths of a
# minute, distance in hundredths of a mile, amounts in cents.
_ENRICHED_BASE_SQL = f"""
SELECT s.*,
       (2 * date_diff('second', pickup_datetime, dropoff_datetime) * 100 + 60) // 120 AS dur_h,
       CAST(round(trip_distance * 100) AS BIGINT) AS dist_h,
       CAST(round(tip_amount * 100) AS BIGINT) AS tip_c,
       CAST(round(fare_amount * 100) AS BIGINT) AS fare_c,
       CAST(round(total_amount * 100) AS BIGINT) AS total_c
FROM ({STAGING_TRIPS_SQL}) s
"""

ENRICHED_TRIPS_SQL = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
       store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       cbd_congestion_fee, source_file, loaded_at, vendor_libelle, rate_code_libelle, payment_libelle,
       dur_h / 100.0 AS trip_duration_minutes,
       CASE WHEN dur_h = 0 THEN NULL ELSE ((2 * dist_h * 6000 + dur_h) // (2 * dur_h)) / 100.0 END
           AS avg_speed_mph,
       CASE WHEN payment_type = 1 THEN
            sign(tip_c * fare_c) * ((2 * 10000 * abs(tip_c) + abs(fare_c)) // (2 * abs(fare_c))) / 100.0
       END AS tip_percentage,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(day(pickup_datetime) AS INTEGER) AS pickup_day,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       strftime(pickup_datetime, '%a') AS day_of_week,
       CASE WHEN trip_distance < 2 THEN 'courte' WHEN trip_distance < 10 THEN 'moyenne' ELSE 'longue' END
           AS categorie_distance,
       CASE WHEN hour(pickup_datetime) < 6 THEN 'nuit' WHEN hour(pickup_datetime) < 12 THEN 'matin'
            WHEN hour(pickup_datetime) < 18 THEN 'apres-midi' ELSE 'soir' END AS periode_journee
FROM ({_ENRICHED_BASE_SQL}) b
"""

# Enriched rows with the integer helpers kept, for the marts below.
_ENRICHED_WITH_HELPERS_SQL = f"""
SELECT e.*, CAST(round(trip_duration_minutes * 100) AS BIGINT) AS dur_h,
       CAST(round(trip_distance * 100) AS BIGINT) AS dist_h,
       CAST(round(total_amount * 100) AS BIGINT) AS total_c,
       CAST(round(tip_amount * 100) AS BIGINT) AS tip_c
FROM ({ENRICHED_TRIPS_SQL}) e
"""

DAILY_SUMMARY_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date,
       count(*) AS trip_count,
       ((2 * sum(dist_h) + count(*)) // (2 * count(*))) / 100.0 AS avg_distance,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       ((2 * sum(total_c) + count(*)) // (2 * count(*))) / 100.0 AS avg_revenue_per_trip,
       ((2 * sum(tip_c) + count(*)) // (2 * count(*))) / 100.0 AS avg_tip
FROM ({_ENRICHED_WITH_HELPERS_SQL}) t
GROUP BY 1
"""

HOURLY_PATTERNS_SQL = f"""
SELECT pickup_hour,
       count(*) AS trip_count,
       ((2 * sum(dist_h) + count(*)) // (2 * count(*))) / 100.0 AS avg_distance,
       CAST((2 * sum(total_c) + 100 * count(*)) // (200 * count(*)) AS DOUBLE) AS avg_revenue,
       CASE WHEN sum(dur_h) = 0 THEN NULL
            ELSE ((2 * sum(dist_h) * 6000 + sum(dur_h)) // (2 * sum(dur_h))) / 100.0 END AS avg_speed
FROM ({_ENRICHED_WITH_HELPERS_SQL}) t
GROUP BY 1
"""

ZONE_ANALYSIS_SQL = f"""
SELECT a.pu_location_id, z.Borough AS borough, z.Zone AS zone, z.service_zone,
       a.total_trips, a.avg_distance, a.avg_revenue, a.total_revenue
FROM (
    SELECT pu_location_id,
           count(*) AS total_trips,
           ((2 * sum(dist_h) + count(*)) // (2 * count(*))) / 100.0 AS avg_distance,
           ((2 * sum(total_c) + count(*)) // (2 * count(*))) / 100.0 AS avg_revenue,
           sum(total_c) / 100.0 AS total_revenue
    FROM ({_ENRICHED_WITH_HELPERS_SQL}) t
    GROUP BY 1
) a
LEFT JOIN taxi_zones z ON z.LocationID = a.pu_location_id
"""


def _pct(num: str, den: str) -> str:
    """100 * num / den rounded half-up to 2 decimals, for non-negative integers."""
    return (f"CASE WHEN ({den}) = 0 THEN NULL "
            f"ELSE ((20000 * ({num}) + ({den})) // (2 * ({den}))) / 100.0 END")


# The raw table with the raw layer's types.
_RAW_TYPED_SQL = """
SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
       CAST(RatecodeID AS BIGINT) AS RatecodeID, store_and_fwd_flag,
       CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
       CAST(payment_type AS BIGINT) AS payment_type,
       CAST(fare_amount AS DECIMAL(12,2)) AS fare_amount, CAST(extra AS DECIMAL(12,2)) AS extra,
       CAST(mta_tax AS DECIMAL(12,2)) AS mta_tax, CAST(tip_amount AS DECIMAL(12,2)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(12,2)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(12,2)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
       CAST(congestion_surcharge AS DECIMAL(12,2)) AS congestion_surcharge,
       CAST(Airport_fee AS DECIMAL(12,2)) AS Airport_fee,
       CAST(cbd_congestion_fee AS DECIMAL(12,2)) AS cbd_congestion_fee,
       source_file, loaded_at
FROM taxi_trips
"""

# Rule name -> predicate for "row fails the rule" (NULL inputs fail, except rate code).
_STAGING_FAILURES = [
    ("fare_not_positive", "NOT coalesce(fare_amount > 0, false)"),
    ("total_not_positive", "NOT coalesce(total_amount > 0, false)"),
    ("tip_negative", "NOT coalesce(tip_amount >= 0, false)"),
    ("distance_out_of_range", "NOT coalesce(trip_distance > 0 AND trip_distance < 100, false)"),
    ("not_chronological", "NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false)"),
    ("over_300_minutes",
     "NOT coalesce(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 300, false)"),
    ("bad_rate_code", "NOT (RatecodeID IS NULL OR RatecodeID BETWEEN 1 AND 6 OR RatecodeID = 99)"),
    ("pu_zone_null", "PULocationID IS NULL"),
    ("do_zone_null", "DOLocationID IS NULL"),
    ("outside_period", "NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' "
                       "AND tpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00', false)"),
]

REJECTED_TRIPS_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT r.*, list_filter([{', '.join(f"CASE WHEN {p} THEN '{n}' END" for n, p in _STAGING_FAILURES)}],
                            lambda x: x IS NOT NULL) AS reasons
    FROM ({_RAW_TYPED_SQL}) r
) WHERE len(reasons) > 0
"""

REJECTION_REASONS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS rule, count(*) FILTER (WHERE {p}) AS failed_rows, "
    f"{_pct(f'count(*) FILTER (WHERE {p})', 'count(*)')} AS share_pct FROM taxi_trips"
    for n, p in _STAGING_FAILURES)

STAGING_ACCEPTED_VALUES_SQL = f"""
WITH s AS ({STAGING_TRIPS_SQL})
SELECT 'payment_type' AS column_name, payment_type AS value, count(*) AS row_count FROM s
WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5, 6) GROUP BY 2
UNION ALL
SELECT 'rate_code_id', rate_code_id, count(*) FROM s
WHERE rate_code_id IS NOT NULL AND rate_code_id NOT IN (1, 2, 3, 4, 5, 6, 99) GROUP BY 2
UNION ALL
SELECT 'vendor_id', vendor_id, count(*) FROM s
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (1, 2, 6, 7) GROUP BY 2
"""

ORPHAN_PICKUP_ZONES_SQL = f"""
SELECT pu_location_id, total_trips FROM ({ZONE_ANALYSIS_SQL}) z
WHERE pu_location_id IS NOT NULL
  AND pu_location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
"""

FACT_TRIPS_SQL = f"""
SELECT e.*, p.Borough AS pu_borough, p.Zone AS pu_zone, p.service_zone AS pu_service_zone,
       d.Borough AS do_borough, d.Zone AS do_zone, d.service_zone AS do_service_zone
FROM ({ENRICHED_TRIPS_SQL}) e
LEFT JOIN taxi_zones p ON p.LocationID = e.pu_location_id
LEFT JOIN taxi_zones d ON d.LocationID = e.do_location_id
"""
