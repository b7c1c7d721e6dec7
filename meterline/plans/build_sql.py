"""Reference SQL (DuckDB dialect) for the quality suite over ``taxi_trips`` and ``taxi_zones``.

Each layer is stated by its own reference statement; each check becomes one
row, so the statement lists the 41 checks in the same words as the suite.
"""

from meterline.jobs.trips_sql import (
    DAILY_SUMMARY_SQL, ENRICHED_TRIPS_SQL, HOURLY_PATTERNS_SQL, STAGING_TRIPS_SQL, ZONE_ANALYSIS_SQL,
    _RAW_TYPED_SQL,
)

_LAYERS = {
    "raw": _RAW_TYPED_SQL, "zones": "SELECT * FROM taxi_zones", "stg": STAGING_TRIPS_SQL,
    "int": ENRICHED_TRIPS_SQL, "daily_summary": DAILY_SUMMARY_SQL, "hourly_patterns": HOURLY_PATTERNS_SQL,
    "zone_analysis": ZONE_ANALYSIS_SQL,
}

# (table, column, kind, severity, failing-row predicate or value list)
_CHECKS = [
    ("raw", "tpep_pickup_datetime", "not_null", "error", None),
    ("raw", "PULocationID", "not_null", "error", None),
    ("raw", "DOLocationID", "not_null", "error", None),
    ("zones", "LocationID", "unique", "error", None),
    ("zones", "LocationID", "not_null", "error", None),
    ("stg", "pickup_datetime", "not_null", "error", None),
    ("stg", "pu_location_id", "not_null", "error", None),
    ("stg", "do_location_id", "not_null", "error", None),
    ("stg", "fare_amount", "not_null", "error", None),
    ("stg", "total_amount", "not_null", "error", None),
    ("stg", "fare_amount", "expression", "error", "NOT (fare_amount >= 0)"),
    ("stg", "total_amount", "expression", "error", "NOT (total_amount >= 0)"),
    ("stg", "trip_distance", "expression", "error", "NOT (trip_distance >= 0)"),
    ("stg", "dropoff_datetime", "expression", "error", "NOT (dropoff_datetime > pickup_datetime)"),
    ("stg", "payment_type", "accepted_values", "error", "0, 1, 2, 3, 4, 5, 6"),
    ("stg", "rate_code_id", "accepted_values", "error", "1, 2, 3, 4, 5, 6, 99"),
    ("stg", "vendor_id", "accepted_values", "error", "1, 2, 6, 7"),
    ("int", "trip_duration_minutes", "accepted_range", "error", "NOT (trip_duration_minutes > 0)"),
    ("int", "avg_speed_mph", "accepted_range", "warn", "NOT (avg_speed_mph >= 0 AND avg_speed_mph <= 100)"),
    ("int", "tip_percentage", "accepted_range", "error", "NOT (tip_percentage >= 0)"),
    ("daily_summary", "trip_date", "unique", "error", None),
    ("daily_summary", "trip_date", "not_null", "error", None),
    ("daily_summary", "avg_revenue_per_trip", "accepted_range", "error", "NOT (avg_revenue_per_trip > 0)"),
    ("hourly_patterns", "pickup_hour", "unique", "error", None),
    ("hourly_patterns", "pickup_hour", "not_null", "error", None),
    ("hourly_patterns", "pickup_hour", "accepted_range", "error", "NOT (pickup_hour >= 0 AND pickup_hour <= 23)"),
    *[("zone_analysis", c, "not_null", "error", None) for c in
      ["pu_location_id", "borough", "zone", "service_zone", "total_trips", "avg_distance", "avg_revenue",
       "total_revenue"]],
    ("zone_analysis", "pu_location_id", "unique", "error", None),
    ("zone_analysis", "pu_location_id", "relationships", "warn", None),
    ("zone_analysis", "service_zone", "accepted_values", "error",
     "'Yellow Zone', 'Boro Zone', 'Airports', 'EWR', 'N/A', 'Unknown'"),
    ("zone_analysis", "total_trips", "expression", "error", "NOT (total_trips > 0)"),
    ("zone_analysis", "avg_distance", "expression", "error", "NOT (avg_distance >= 0)"),
    ("zone_analysis", "avg_revenue", "expression", "error", "NOT (avg_revenue >= 0)"),
    ("zone_analysis", "total_revenue", "expression", "error", "NOT (total_revenue >= 0)"),
]


def _failures(table: str, column: str, kind: str, arg) -> str:
    src = f"({_LAYERS[table]})"
    if kind == "not_null":
        return f"(SELECT count(*) FROM {src} WHERE {column} IS NULL)"
    if kind == "unique":
        return (f"(SELECT count(*) FROM (SELECT {column} FROM {src} WHERE {column} IS NOT NULL "
                f"GROUP BY {column} HAVING count(*) > 1))")
    if kind == "accepted_values":
        return f"(SELECT count(DISTINCT {column}) FROM {src} WHERE {column} IS NOT NULL AND {column} NOT IN ({arg}))"
    if kind == "relationships":
        return (f"(SELECT count(*) FROM {src} WHERE {column} IS NOT NULL "
                f"AND {column} NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL))")
    return f"(SELECT count(*) FROM {src} WHERE {arg})"


QUALITY_SUITE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS check_kind, "
    f"CAST(f AS BIGINT) AS failures, CASE WHEN f > 0 THEN '{sev}' ELSE 'pass' END AS status "
    f"FROM (SELECT {_failures(t, c, k, a)} AS f)"
    for t, c, k, sev, a in _CHECKS)
