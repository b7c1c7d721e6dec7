"""Index of the reference SQL statements kept beside each job module."""

from __future__ import annotations

from meterline.jobs import landing_sql, monitoring_sql, profile_sql, reports_sql, trips_sql
from meterline.plans import build_sql


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating what the job of that name returns."""
    out: dict[str, str] = {}
    for module in (trips_sql, reports_sql, profile_sql, monitoring_sql, landing_sql, build_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
