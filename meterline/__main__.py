"""Command line: run one job over a tables folder and show or save its result.

    python -m meterline JOB TABLES_DIR [--show N] [--output PATH] [--master URL]

JOB is the name of a job function in ``meterline.jobs`` (for example
``daily_summary``, ``quality_suite_job``, ``load_freshness``); ``--list``
prints them all. With ``--output`` the result is written as Parquet.

    python -m meterline refresh_marts LANDING_DIR --zones CSV --warehouse DIR

loads new monthly files and the zone seed, then builds, checks and publishes the marts.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from meterline.jobs import landing, monitoring, profile, reports, trips
from meterline.plans import build
from meterline.plans.refresh import refresh_marts


def available_jobs() -> dict:
    jobs = {}
    for module in (trips, reports, profile, monitoring, landing, build):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
            if fn.__module__ == module.__name__ and needed == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame" and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m meterline")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--zones")
    parser.add_argument("--warehouse")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs() | {"refresh_marts": lambda spark, landing_dir: refresh_marts(spark, landing_dir, args.zones, args.warehouse)}
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder; choose from: {', '.join(sorted(jobs))}")
    if args.job == "refresh_marts" and not (args.zones and args.warehouse):
        parser.error("refresh_marts needs --zones and --warehouse")
    from meterline.session import build_session
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
