"""The job from landing folder to marts, and credits per user, on small made-up rows."""

from __future__ import annotations

import os

import pytest

from meterline.__main__ import main
from meterline.operators.monitoring import credits_by_user
from meterline.plans.refresh import refresh_marts
from meterline.sources.sinks import read_published
from tests.test_loading import month_rows, write_month


@pytest.fixture()
def seed(scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("LocationID,Borough,Zone,service_zone\n" + "".join(f'{i},"Made-up","Zone {i}","N/A"\n' for i in range(1, 266)))
    return path


def test_new_files_reach_the_marts_and_bad_ones_leave_them(spark, scratch, seed):
    root, landing_dir = os.path.join(scratch, "warehouse"), os.path.join(scratch, "landing")

    def run():
        return {r.layer: r for r in refresh_marts(spark.newSession(), landing_dir, seed, root).collect()}

    write_month(spark, month_rows(spark, "2024-01", 3), scratch, "yellow_tripdata_2024-01.parquet")
    first = run()
    assert {r.status for r in first.values()} <= {"pass", "warn"}
    assert {first[x].trip_count for x in ("raw", "stg", "int", "daily_summary", "hourly_patterns", "zone_analysis")} == {3}
    write_month(spark, month_rows(spark, "2024-02", 2), scratch, "yellow_tripdata_2024-02.parquet")
    second = run()
    assert second["daily_summary"].trip_count == 5
    assert second["daily_summary"].total_revenue == second["int"].total_revenue
    assert run() == second
    # Rows without a pickup zone fail the checks.
    write_month(spark, month_rows(spark, "2024-03", 4, PULocationID=None), scratch, "yellow_tripdata_2024-03.parquet")
    third = run()
    assert (third["raw"].status, third["daily_summary"].status) == ("error", "skipped")
    assert read_published(spark, root, "final", "daily_summary").agg({"trip_count": "sum"}).first()[0] == 5


def test_command_line_needs_seed_and_warehouse(capsys):
    with pytest.raises(SystemExit):
        main(["refresh_marts", "/landing"])
    assert "--zones" in capsys.readouterr().err


def test_credits_follow_run_time(spark):
    metering = spark.sql("""select w as warehouse_name, timestamp_ntz'2024-03-10 00:00:00' + make_dt_interval(0, h) as start_time,
        timestamp_ntz'2024-03-10 01:00:00' + make_dt_interval(0, h) as end_time, cast(c as decimal(18,6)) as credits_used
        from values ('A', 1, 4), ('A', 2, 2), ('A', 3, 1), ('B', 1, 8), (null, 1, 3) as t(w, h, c)""")
    history = spark.sql("""select w as warehouse_name, u as user_name, to_timestamp_ntz(s) as start_time, cast(m * 60000 as bigint) as total_elapsed_time
        from values ('A', 'ann', '2024-03-10 01:30:00', 60), ('A', 'bo', '2024-03-10 01:00:00', 15), ('A', 'bo', '2024-03-10 09:00:00', 5),
                    ('A', 'cy', '2024-03-10 03:00:00', 0), (null, 'cy', '2024-03-10 01:00:00', 5), ('B', 'cy', null, 5) as t(w, u, s, m)""")
    rows = {(r.month, r.warehouse_name, r.user_name): r for r in credits_by_user(history, metering).collect()}
    expected = {("A", "ann"): 4 * 2 / 3 + 2, ("A", "bo"): 4 / 3, ("A", None): 1, ("B", None): 8, (None, None): 3}
    assert {key[1:]: pytest.approx(r.credits) for key, r in rows.items()} == expected
    assert rows["2024-03", "B", None].cost_usd == 24
