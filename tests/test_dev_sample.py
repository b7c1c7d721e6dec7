"""A small made-up development sample: which trips survive cleaning, and what the marts hold."""

from __future__ import annotations

import pytest

from meterline.operators import enrich, marts, staging
from tests.rows import raw_rows


def trip(pickup: str, dropoff: str, **more) -> dict:
    return {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff, **more}


CLEAN = [
    trip("2024-06-04 07:10:20", "2024-06-04 07:40:50", trip_distance=6.1, PULocationID=10, fare_amount="18.00", tip_amount="4.50", total_amount="27.00"),
    trip("2025-07-12 21:00:00", "2025-07-12 21:45:00", trip_distance=15.0, PULocationID=10, payment_type=2, fare_amount="60.00", tip_amount="0.00", total_amount="64.00"),
    trip("2025-02-02 03:00:00", "2025-02-02 03:06:00", trip_distance=1.2, PULocationID=11, passenger_count=None, fare_amount="8.00", tip_amount="1.00", total_amount="12.50"),
]
DIRTY = [
    trip("2024-06-04 08:00:00", "2024-06-04 08:10:00", trip_distance=0.0),
    trip("2024-06-04 09:00:00", "2024-06-04 09:10:00", fare_amount="-3.00"),
    trip("2024-06-04 10:00:00", "2024-06-04 10:00:00"),
    trip("2026-06-04 11:00:00", "2026-06-04 11:10:00"),
    trip("2024-06-04 12:00:00", "2024-06-04 12:10:00", DOLocationID=None),
]


@pytest.fixture(scope="module")
def enriched(spark):
    return enrich.int_trip_metrics(staging.stg_trips(raw_rows(spark, CLEAN + DIRTY))).cache()


def test_clean_trips_survive_with_their_metrics(enriched):
    got = {(str(r.pickup_datetime), r.trip_duration_minutes, r.avg_speed_mph, r.tip_percentage, r.day_of_week, r.categorie_distance, r.passenger_count)
           for r in enriched.collect()}
    assert got == {("2024-06-04 07:10:20", 30.5, 12.0, 25.0, "Tue", "moyenne", 1),
                   ("2025-07-12 21:00:00", 45.0, 20.0, None, "Sat", "longue", 1),
                   ("2025-02-02 03:00:00", 6.0, 12.0, 12.5, "Sun", "courte", 1)}


def test_marts_hold_their_sums(spark, enriched):
    zones = spark.createDataFrame([(10, "North", "Harbour", "Boats")], "LocationID int, Borough string, Zone string, service_zone string")
    by_zone = {r.pu_location_id: r for r in marts.zone_analysis(enriched, zones).collect()}
    assert (by_zone[10].borough, by_zone[10].total_trips, by_zone[10].avg_distance, by_zone[10].avg_revenue, by_zone[10].total_revenue) == ("North", 2, 10.55, 45.5, 91.0)
    assert by_zone[11].borough is None and by_zone[11].total_trips == 1
    assert {str(r.trip_date): str(r.total_revenue) for r in marts.daily_summary(enriched).collect()} == {
        "2024-06-04": "27.00", "2025-07-12": "64.00", "2025-02-02": "12.50"}
