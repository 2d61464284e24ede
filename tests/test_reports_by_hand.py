"""Reports over a few invented rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.test_trip_reports import TRIP_COLUMNS
from tollgate.operators import relational, trip_quality, trips as ops

EARLY, LATE = dt.datetime(2020, 1, 15, 8, 10), dt.datetime(2020, 1, 16, 8)
SPREAD = math.sqrt(200)  # of 20 and 40, and of 60 and 80


def trip(trip_id, vendor=1, pickup=EARLY, passengers=1, miles=1.0, payment=1, fare=8.0, tip=2.0, start=10, end=20,
         minutes=5):
    """A trip without surcharges: its revenue is twice the fare and tip."""
    dropoff = None if pickup is None else pickup + dt.timedelta(minutes=minutes)
    return (trip_id, vendor, pickup, dropoff, passengers, miles, 1, "N", start, end, payment, fare, 0.0, 0.0, tip,
            0.0, 0.0, fare + tip)


@pytest.fixture(scope="module")
def four_trips(spark):
    rows = [trip(1),
            trip(2, pickup=dt.datetime(2020, 1, 15, 8, 40), passengers=3, miles=2.0, fare=16.0, tip=4.0),
            trip(3, 2, dt.datetime(2020, 1, 15, 9), miles=4.0, payment=2, fare=30.0, tip=0.0, end=30),
            trip(4, 2, LATE, 2, 12.0, 2, 40.0, 0.0, start=11)]
    return ops.add_revenue(spark.createDataFrame(rows, TRIP_COLUMNS)).cache()


EXPECTED = {
    ops.top_routes: [(10, 20, 4, 2, 1.5), (11, 20, 2, 1, 12.0), (10, 30, 1, 1, 4.0)],
    ops.top_vendors_on_date: [(1, "2020-01-15", 30.0, 4, 3.0, 2), (2, "2020-01-15", 30.0, 1, 4.0, 1)],
    ops.revenue_trend: [("2020-01-15", 8, 60.0, 2, 30.0), ("2020-01-15", 9, 60.0, 1, 60.0), ("2020-01-16", 8, 80.0, 1, 80.0)],
    ops.vendor_market_share: [(1, 2, 60.0, 30.0, 1.5, 2.0, SPREAD, 50.0, 30.0), (2, 2, 140.0, 70.0, 8.0, 1.5, SPREAD, 50.0, 70.0)],
    ops.peak_hours: [(8, 3, 6, 140 / 3, 5.0), (9, 1, 1, 60.0, 4.0)],
    ops.pickup_hotspots: [(10, 3, 5, 40.0), (11, 1, 2, 80.0)],
    ops.dropoff_hotspots: [(20, 3, 6, 140 / 3), (30, 1, 1, 60.0)],
    ops.payment_type_stats: [(1, "Credit Card", 2, 60.0, 30.0, 3.0, 25.0), (2, "Cash", 2, 140.0, 70.0, 0.0, 0.0)],
    ops.payment_mode_summary: [(1, 2, 2), (2, 2, 2)],
    ops.distance_bucket_stats: [("0-1 miles", 1, 20.0, 8.0, 2.0, 1.0, 1.0), ("1-3 miles", 1, 40.0, 16.0, 4.0, 2.0, 2.0),
                                ("3-5 miles", 1, 60.0, 30.0, 0.0, 4.0, 4.0), ("10+ miles", 1, 80.0, 40.0, 0.0, 12.0, 12.0)],
    ops.surge_by_time: [(4, 8, 20.0, 2, 0.0), (4, 9, 15.0, 1, None), (5, 8, 80 / 12, 1, None)],
    ops.passenger_group_stats: [(1, 2, 80.0, 40.0, 2.5, 1.0, 40.0), (2, 1, 80.0, 80.0, 12.0, 0.0, 40.0),
                                (3, 1, 40.0, 40.0, 2.0, 4.0, 40 / 3)],
    ops.trip_summary: [(4, 2, 2, 2, EARLY, LATE, 200.0, 50.0, 7, 1.75, 19.0, 4.75)],
    ops.table_quality_check: [(4, 2, EARLY, LATE, 50.0)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_trip_report(four_trips, report):
    found = [tuple(row) for row in report(four_trips).collect()]
    if report is ops.vendor_market_share:  # the only one without an order
        found.sort()
    assert len(found) == len(EXPECTED[report])
    for row, expected in zip(found, EXPECTED[report]):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in expected)


def test_quality_report_counts_each_problem(spark):
    rows = [trip(1), trip(1), trip(2, fare=-1.0), trip(3, passengers=0), trip(4, miles=None), trip(5, pickup=None),
            trip(6, minutes=0), trip(7, pickup=dt.datetime(2020, 2, 1))]
    found = trip_quality.trip_quality_report(spark.createDataFrame(rows, TRIP_COLUMNS)).collect()
    assert {r.records for r in found} == {8}
    assert {r.problem: r.affected for r in found} == {
        "negative_or_missing_fare": 1, "no_passengers": 1, "no_distance": 1, "missing_time": 1,
        "dropoff_not_after_pickup": 1, "pickup_outside_month": 2, "repeated_copies": 1, "fails_cleaning": 4}


def test_one_record_is_kept_of_each_trip(spark):
    rows = [trip(1, vendor=1, fare=9.0), trip(1, vendor=2), trip(1, vendor=2), trip(2)]
    found = trip_quality.dedupe_trip_records(spark.createDataFrame(rows, TRIP_COLUMNS)).collect()
    assert sorted((r.trip_id, r.VendorID, r.fare_amount) for r in found) == [(1, 2, 8.0), (2, 1, 8.0)]


def test_leaderboard_sums_the_best_score_of_each_challenge(spark):
    hackers = spark.createDataFrame([(1, "Ada"), (2, "Bo"), (3, "Cy")], "hacker_id long, name string")
    submissions = spark.createDataFrame([(1, 1, 5), (1, 1, 7), (1, 2, 3), (2, 1, 10), (3, 1, 0), (3, 2, None)],
                                        "hacker_id long, challenge_id long, score int")
    found = relational.contest_leaderboard(hackers, submissions).collect()
    assert [tuple(r) for r in found] == [(1, "Ada", 10), (2, "Bo", 10)]


def test_totals_that_do_not_add_up(spark):
    """trip() leaves the surcharge out of the total, so only trips without one add up."""
    rows = [trip(1), trip(2), trip(2), trip(3), trip(4)]
    surcharges = spark.createDataFrame([(1, 0.0), (2, 2.5), (4, None), (9, 1.0)], "trip_id long, congestion_surcharge double")
    found = trip_quality.reconcile_trip_charges(spark.createDataFrame(rows, TRIP_COLUMNS), surcharges)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (2, 10.0, 12.5, -2.5, "mismatch"), (2, 10.0, 12.5, -2.5, "mismatch"), (3, 10.0, None, None, "incomplete"),
        (4, 10.0, None, None, "incomplete")]
