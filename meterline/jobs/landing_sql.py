"""Reference SQL (DuckDB dialect) for the landing audit, over ``landing_manifest`` and ``landing_files``."""

LANDING_FILE_AUDIT_SQL = """
WITH f AS (
    SELECT CAST(regexp_extract(path, '/yellow_tripdata_(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER) AS year,
           CAST(regexp_extract(path, '/yellow_tripdata_(\\d{4})-(\\d{2})\\.parquet$', 2) AS INTEGER) AS month,
           arg_min(length, path) AS actual_bytes
    FROM landing_files WHERE regexp_matches(path, '/yellow_tripdata_\\d{4}-\\d{2}\\.parquet$')
    GROUP BY 1, 2
)
SELECT m.year, m.month, m.expected_bytes, f.actual_bytes,
       CASE WHEN f.actual_bytes IS NULL OR f.actual_bytes = 0 THEN 'absent_or_empty'
            WHEN m.expected_bytes > 0 AND m.expected_bytes <> f.actual_bytes THEN 'size_mismatch'
            ELSE 'ok' END AS status
FROM landing_manifest m LEFT JOIN f ON f.year = m.year AND f.month = m.month
"""

LANDING_STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS months FROM ({LANDING_FILE_AUDIT_SQL}) a GROUP BY status
"""
