"""Reference SQL (DuckDB dialect) for the monitoring jobs at their default reporting instant.

The instant is 2025-12-20 12:00:00; "last 30 days" starts after 2025-11-20 12:00:00
and "last 7 days" after 2025-12-13 12:00:00.
"""

from meterline.jobs.reports_sql import ENRICHED_TRIPS_SQL
from meterline.jobs.trips_sql import DAILY_SUMMARY_SQL, HOURLY_PATTERNS_SQL, ZONE_ANALYSIS_SQL, _pct

_SINCE_30 = "TIMESTAMP '2025-11-20 12:00:00'"
_SINCE_7 = "TIMESTAMP '2025-12-13 12:00:00'"

CREDITS_DAILY_SQL = f"""
SELECT CAST(start_time AS DATE) AS day, warehouse_name,
       CAST(round(sum(credits_used_compute), 4) AS DECIMAL(38,4)) AS credits_compute,
       CAST(round(sum(credits_used_cloud_services), 4) AS DECIMAL(38,4)) AS credits_cloud_services,
       CAST(round(sum(credits_used), 4) AS DECIMAL(38,4)) AS credits_total
FROM warehouse_metering WHERE start_time > {_SINCE_30} GROUP BY 1, 2
"""

CREDITS_DAILY_TOTAL_SQL = f"""
SELECT CAST(start_time AS DATE) AS day,
       CAST(round(sum(credits_used_compute), 4) AS DECIMAL(38,4)) AS credits_compute,
       CAST(round(sum(credits_used_cloud_services), 4) AS DECIMAL(38,4)) AS credits_cloud_services,
       CAST(round(sum(credits_used), 4) AS DECIMAL(38,4)) AS credits_total
FROM warehouse_metering WHERE start_time > {_SINCE_30} GROUP BY 1
"""

COST_MONTH_SQL = """
SELECT DATE '2025-12-01' AS month, CAST(round(sum(credits_used), 2) AS DECIMAL(38,2)) AS credits,
       CAST(round(sum(credits_used) * 3.00, 2) AS DECIMAL(38,2)) AS estimated_cost_usd
FROM warehouse_metering WHERE start_time >= TIMESTAMP '2025-12-01 00:00:00'
"""

QUERIES_HEALTH_SQL = f"""
SELECT count(*) AS total_queries, count(*) FILTER (WHERE execution_status = 'FAIL') AS failed_queries,
       {_pct("count(*) FILTER (WHERE execution_status = 'FAIL')", 'count(*)')} AS fail_rate_pct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE ((2 * sum(total_elapsed_time) + 10 * count(*)) // (20 * count(*))) / 100.0 END AS avg_duration_s,
       ((2 * max(total_elapsed_time) + 10) // 20) / 100.0 AS max_duration_s
FROM query_log WHERE start_time > {_SINCE_7}
"""


def _top(order: str) -> str:
    return f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY {order}, query_id) AS INTEGER) AS rank, query_id,
           substring(query_text, 1, 200) AS query_excerpt, user_name, warehouse_name,
           ((2 * total_elapsed_time + 10) // 20) / 100.0 AS duration_s, credits_used_cloud_services
    FROM query_log WHERE start_time > {_SINCE_7}
) WHERE rank <= 10
"""


TOP_QUERIES_BY_DURATION_SQL = _top("total_elapsed_time DESC NULLS LAST")
TOP_QUERIES_BY_CREDITS_SQL = _top("credits_used_cloud_services DESC NULLS LAST")

FAILED_QUERIES_SQL = f"""
SELECT query_id, substring(query_text, 1, 200) AS query_excerpt, error_code, error_message, user_name, start_time
FROM query_log WHERE execution_status = 'FAIL' AND start_time > {_SINCE_7}
"""


def _gb(c: str) -> str:
    return f"((2 * CAST({c} AS HUGEINT) * 1000 + 1073741824) // 2147483648) / 1000.0"


STORAGE_USAGE_SQL = f"""
SELECT usage_date, {_gb('storage_bytes')} AS storage_gb, {_gb('stage_bytes')} AS stage_gb,
       {_gb('failsafe_bytes')} AS failsafe_gb
FROM storage_daily WHERE usage_date > DATE '2025-11-20'
"""

QUOTA_STATUS_SQL = """
SELECT day, credits_day, credits_mtd, pct_used,
       CASE WHEN pct_used >= 100 THEN 100 WHEN pct_used >= 95 THEN 95 WHEN pct_used >= 80 THEN 80
            WHEN pct_used >= 50 THEN 50 END AS threshold_pct,
       CASE WHEN pct_used >= 100 THEN 'suspend_immediate' WHEN pct_used >= 95 THEN 'suspend'
            WHEN pct_used >= 50 THEN 'notify' ELSE 'ok' END AS level
FROM (
    SELECT day, credits_day, credits_mtd, 100.0 * CAST(credits_mtd AS DOUBLE) / 100.0 AS pct_used
    FROM (
        SELECT day, credits_day,
               CAST(sum(credits_day) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS DECIMAL(38,6))
                   AS credits_mtd
        FROM (SELECT CAST(start_time AS DATE) AS day, CAST(sum(credits_used) AS DECIMAL(38,6)) AS credits_day
              FROM warehouse_metering GROUP BY 1)
    )
)
"""

LOAD_HISTORY_SQL = """
SELECT source_file, count(*) AS row_count, max(loaded_at) AS loaded_at,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL
                        OR strftime(tpep_pickup_datetime, '%Y-%m')
                           <> regexp_extract(source_file, 'yellow_tripdata_(\\d{4}-\\d{2})', 1)) AS stray_rows
FROM taxi_trips GROUP BY 1
"""

LOAD_FRESHNESS_SQL = f"""
SELECT (SELECT max(loaded_at) FROM taxi_trips) AS last_load_at,
       date_diff('hour', (SELECT max(loaded_at) FROM taxi_trips), TIMESTAMP '2025-12-20 12:00:00')
           AS hours_since_last_load,
       (SELECT count(*) FROM taxi_trips) AS raw_rows,
       (SELECT count(*) FROM ({ENRICHED_TRIPS_SQL})) AS staging_metric_rows,
       (SELECT count(*) FROM ({DAILY_SUMMARY_SQL})) AS final_daily_rows,
       (SELECT count(*) FROM ({ZONE_ANALYSIS_SQL})) AS final_zone_rows,
       (SELECT count(*) FROM ({HOURLY_PATTERNS_SQL})) AS final_hourly_rows,
       TIMESTAMP '2025-12-20 12:00:00' AS checked_at
"""
