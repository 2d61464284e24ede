"""Fleet reports on worked rows, and against plain SQL on whole tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_reports_by_hand import trip
from tests.test_trip_reports import TRIP_COLUMNS
from tollgate.operators import fleet, fleet_sql
from tollgate.plans import trip_reports


def at(day, hour, minute=0):
    return dt.datetime(2020, 1, day, hour, minute)


@pytest.fixture(scope="module")
def night(spark):
    rows = [trip(1, pickup=at(1, 23, 50), minutes=30, start=1, end=2), trip(2, pickup=at(1, 23, 55), minutes=5, start=1, end=2),
            trip(3, pickup=at(2, 0, 0), minutes=20, start=2, end=1), trip(4, pickup=at(2, 0, 20), minutes=10, start=1, end=1),
            trip(5, pickup=at(2, 5), minutes=0), trip(6, pickup=None), trip(7, pickup=at(3, 1), fare=-1.0)]
    return spark.createDataFrame(rows, TRIP_COLUMNS)


def test_trips_across_midnight_count_on_both_dates(night):
    assert sorted(map(tuple, fleet.peak_trips_under_way(night, range_seconds=60).collect())) == [
        ("2020-01-01", 2, at(1, 23, 55)), ("2020-01-02", 2, at(2, 0, 0))]


def test_a_taxi_leaves_again_at_the_moment_it_arrives(night):
    assert sorted(map(tuple, fleet.taxis_needed_by_zone(night, range_seconds=60).collect())) == [
        (1, 3, 2, 2, at(1, 23, 55), 1), (2, 1, 2, 0, None, 1)]


@pytest.mark.parametrize("job, sql", [(trip_reports.peak_trips_under_way, fleet_sql.PEAK_TRIPS_UNDER_WAY_SQL),
                                      (trip_reports.taxis_needed_by_zone, fleet_sql.TAXIS_NEEDED_BY_ZONE_SQL)])
def test_whole_tables_match_sql(spark, sf_dir, odd_dir, check_sql, job, sql):
    for folder in (sf_dir, odd_dir):
        check_sql(job(spark, folder), sql, folder)


def test_equal_sums_of_taxis_needed_and_left(spark, sf_dir):
    row = trip_reports.taxis_needed_by_zone(spark, sf_dir).selectExpr("sum(taxis_needed)", "sum(taxis_left)").first()
    assert row[0] == row[1] > 0
