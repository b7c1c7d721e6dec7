"""Reference SQL (DuckDB dialect) for the report jobs, over ``taxi_trips`` and ``taxi_zones``."""

from meterline.jobs.trips_sql import (
    DAILY_SUMMARY_SQL, ENRICHED_TRIPS_SQL, HOURLY_PATTERNS_SQL, STAGING_TRIPS_SQL, ZONE_ANALYSIS_SQL, _pct,
)

CLEANING_YIELD_SQL = f"""
WITH r AS (SELECT count(*) AS n FROM taxi_trips), c AS (SELECT count(*) AS n FROM ({ENRICHED_TRIPS_SQL}) e)
SELECT r.n AS raw_rows, c.n AS clean_rows, r.n - c.n AS removed_rows, {_pct('r.n - c.n', 'r.n')} AS removed_pct
FROM r, c
"""

GLOBAL_KPIS_SQL = f"""
SELECT count(*) AS trip_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_revenue,
       avg(trip_distance) AS avg_distance, sum(trip_distance) AS total_distance,
       avg(trip_duration_minutes) AS avg_duration_minutes, avg(avg_speed_mph) AS avg_speed_mph,
       avg(CAST(passenger_count AS DOUBLE)) AS avg_passengers
FROM ({ENRICHED_TRIPS_SQL}) e
"""

TOP_ZONES_BY_REVENUE_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, pu_location_id) AS INTEGER) AS rank,
           pu_location_id, zone, borough, total_trips, total_revenue
    FROM ({ZONE_ANALYSIS_SQL}) z
) WHERE rank <= 10 ORDER BY rank
"""

BOROUGH_ROLLUP_SQL = f"""
SELECT borough, CAST(sum(total_trips) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue
FROM ({ZONE_ANALYSIS_SQL}) z GROUP BY borough
"""

PEAK_HOURS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pickup_hour) AS INTEGER) AS rank,
       pickup_hour, trip_count, avg_speed
FROM ({HOURLY_PATTERNS_SQL}) h
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT CAST(isodow(trip_date) AS INTEGER) AS iso_weekday, strftime(trip_date, '%a') AS day_name,
       avg(CAST(trip_count AS DOUBLE)) AS avg_daily_trips
FROM ({DAILY_SUMMARY_SQL}) d GROUP BY 1, 2
"""

BUSIEST_DAYS_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, trip_date) AS INTEGER) AS rank, trip_date, trip_count
    FROM ({DAILY_SUMMARY_SQL}) d
) WHERE rank <= 3
"""

QUIETEST_DAYS_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY trip_count, trip_date) AS INTEGER) AS rank, trip_date, trip_count
    FROM ({DAILY_SUMMARY_SQL}) d
) WHERE rank <= 3
"""

MONTHLY_TREND_SQL = f"""
SELECT strftime(trip_date, '%Y-%m') AS month, CAST(sum(trip_count) AS BIGINT) AS trip_count,
       CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue
FROM ({DAILY_SUMMARY_SQL}) d GROUP BY 1
"""

DISTANCE_MIX_SQL = f"""
SELECT categorie_distance, count(*) AS trip_count, CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_total_amount
FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY 1
"""

DAY_PERIOD_MIX_SQL = f"""
SELECT periode_journee, count(*) AS trip_count FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY 1
"""

PAYMENT_MIX_SQL = f"""
SELECT payment_type, trip_count, CAST(trip_count AS DOUBLE) / sum(trip_count) OVER () AS share,
       CASE WHEN payment_type = 1 THEN tip END AS avg_card_tip_pct
FROM (
    SELECT payment_type, count(*) AS trip_count,
           avg(CASE WHEN payment_type = 1 AND fare_amount <> 0
                    THEN 100.0 * CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) END) AS tip
    FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY 1
) g
"""

YEARLY_GROWTH_SQL = f"""
WITH y AS (
    SELECT CAST(year(trip_date) AS INTEGER) AS year, CAST(sum(trip_count) AS BIGINT) AS trip_count,
           CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue
    FROM ({DAILY_SUMMARY_SQL}) d GROUP BY 1
)
SELECT y.year, y.trip_count, y.total_revenue,
       100.0 * CAST(y.trip_count - p.trip_count AS DOUBLE) / CAST(p.trip_count AS DOUBLE) AS trips_change_pct,
       100.0 * CAST(y.total_revenue - p.total_revenue AS DOUBLE) / CAST(p.total_revenue AS DOUBLE)
           AS revenue_change_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1
"""

WEEKEND_SPLIT_SQL = f"""
SELECT CASE WHEN isodow(pickup_datetime) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS trip_count, avg(trip_distance) AS avg_distance,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_total_amount
FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY 1
"""

DAILY_ACTIVITY_SQL = f"""
SELECT count(*) AS days, CAST(sum(trip_count) AS DOUBLE) / count(*) AS avg_daily_trips,
       CAST(sum(total_revenue) AS DOUBLE) / count(*) AS avg_daily_revenue
FROM ({DAILY_SUMMARY_SQL}) d
"""

UNKNOWN_ZONE_SHARE_SQL = f"""
SELECT CAST(coalesce(u, 0) AS BIGINT) AS unknown_trips, CAST(coalesce(t, 0) AS BIGINT) AS total_trips,
       {_pct('coalesce(u, 0)', 'coalesce(t, 0)')} AS unknown_share_pct
FROM (
    SELECT sum(CASE WHEN borough IS NULL OR borough IN ('Unknown', 'N/A') THEN total_trips ELSE 0 END) AS u,
           sum(total_trips) AS t
    FROM ({ZONE_ANALYSIS_SQL}) z
)
"""

BRIEF_CATEGORIES_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, pu_location_id, trip_distance, total_amount,
       CASE WHEN trip_distance <= 1 THEN 'Short' WHEN trip_distance <= 5 THEN 'Medium'
            WHEN trip_distance <= 10 THEN 'Long' ELSE 'Very Long' END AS distance_category,
       CASE WHEN hour(pickup_datetime) BETWEEN 6 AND 9 THEN 'Morning Rush'
            WHEN hour(pickup_datetime) BETWEEN 10 AND 15 THEN 'Daytime'
            WHEN hour(pickup_datetime) BETWEEN 16 AND 19 THEN 'Evening Rush'
            WHEN hour(pickup_datetime) BETWEEN 20 AND 23 THEN 'Evening' ELSE 'Night' END AS time_period,
       CASE WHEN isodow(pickup_datetime) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM ({ENRICHED_TRIPS_SQL}) e
"""

SPEED_GUARD_SQL = f"""
SELECT * FROM ({ENRICHED_TRIPS_SQL}) e WHERE avg_speed_mph IS NOT NULL AND avg_speed_mph <= 100
"""

OD_FLOWS_BY_ZONE_SQL = f"""
SELECT p.pu_location_id, p.do_location_id, zp.Zone AS pu_zone, zd.Zone AS do_zone, p.trip_count,
       p.total_revenue
FROM (
    SELECT pu_location_id, do_location_id, count(*) AS trip_count,
           CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
    FROM ({STAGING_TRIPS_SQL}) s GROUP BY 1, 2
) p
LEFT JOIN taxi_zones zp ON zp.LocationID = p.pu_location_id
LEFT JOIN taxi_zones zd ON zd.LocationID = p.do_location_id
"""

OD_FLOWS_BY_BOROUGH_SQL = f"""
SELECT zp.Borough AS pu_borough, zd.Borough AS do_borough, count(*) AS trip_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM ({STAGING_TRIPS_SQL}) s
LEFT JOIN taxi_zones zp ON zp.LocationID = s.pu_location_id
LEFT JOIN taxi_zones zd ON zd.LocationID = s.do_location_id
GROUP BY 1, 2
"""

OD_FLOWS_BY_SERVICE_ZONE_SQL = f"""
SELECT zp.service_zone AS pu_service_zone, zd.service_zone AS do_service_zone, count(*) AS trip_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM ({STAGING_TRIPS_SQL}) s
LEFT JOIN taxi_zones zp ON zp.LocationID = s.pu_location_id
LEFT JOIN taxi_zones zd ON zd.LocationID = s.do_location_id
GROUP BY 1, 2
"""
