"""Trip reports against their reference SQL, and hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tollgate.operators import trips as ops
from tollgate.operators import trips_sql as S
from tollgate.plans import trip_reports as jobs
from tests.compare import plan_text

CASES = {
    "clean_trips": S.CLEAN_TRIPS_SQL,
    "trip_revenue": S.TRIP_REVENUE_SQL,
    "passengers_by_area": S.PASSENGERS_BY_AREA_SQL,
    "fare_by_vendor": S.FARE_BY_VENDOR_SQL,
    "running_payment_count": S.RUNNING_PAYMENT_COUNT_SQL,
    "payment_mode_summary": S.PAYMENT_MODE_SUMMARY_SQL,
    "top_vendors_on_date": S.TOP_VENDORS_ON_DATE_SQL,
    "top_routes": S.TOP_ROUTES_SQL,
    "recent_pickups": S.RECENT_PICKUPS_SQL,
    "revenue_trend": S.REVENUE_TREND_SQL,
    "vendor_market_share": S.VENDOR_MARKET_SHARE_SQL,
    "peak_hours": S.PEAK_HOURS_SQL,
    "pickup_hotspots": S.PICKUP_HOTSPOTS_SQL,
    "dropoff_hotspots": S.DROPOFF_HOTSPOTS_SQL,
    "payment_type_stats": S.PAYMENT_TYPE_STATS_SQL,
    "payment_labels": S.PAYMENT_LABELS_SQL,
    "distance_buckets": S.DISTANCE_BUCKETS_SQL,
    "distance_bucket_stats": S.DISTANCE_BUCKET_STATS_SQL,
    "surge_by_time": S.SURGE_BY_TIME_SQL,
    "passenger_group_stats": S.PASSENGER_GROUP_STATS_SQL,
    "trip_summary": S.TRIP_SUMMARY_SQL,
    "calendar_flags": S.CALENDAR_FLAGS_SQL,
    "sample_hit_probability": S.SAMPLE_HIT_PROBABILITY_SQL,
    "trip_quality_report": S.TRIP_QUALITY_REPORT_SQL,
    "dedupe_trip_records": S.DEDUPE_TRIP_RECORDS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf_dir, check_sql, name):
    check_sql(getattr(jobs, name)(spark, sf_dir), CASES[name], sf_dir)


@pytest.mark.parametrize("name", ["vendor_market_share", "running_payment_count", "top_routes", "trip_summary",
                                  "sample_hit_probability", "calendar_flags", "trip_quality_report",
                                  "dedupe_trip_records"])
def test_report_on_odd_rows(spark, odd_dir, check_sql, name):
    check_sql(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)


TRIP_COLUMNS = ("trip_id bigint, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
                "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
                "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
                "total_amount double")


def _trip(trip_id, fare=10.0, passengers=1, distance=1.0, pickup=dt.datetime(2020, 1, 15, 8), payment=1,
          tip=2.0, total=13.3, flag="N", zone=1):
    dropoff = None if pickup is None else pickup + dt.timedelta(minutes=5)
    return (trip_id, 1, pickup, dropoff, passengers, distance, 1, flag, zone, 2, payment, fare, 0.5, 0.5, tip,
            0.0, 0.3, total)


def test_cleaning_edges(spark):
    rows = [_trip(1, fare=0.0), _trip(2, fare=-1.0), _trip(3, passengers=0), _trip(4, distance=0.0),
            _trip(5, fare=None), _trip(6, pickup=None)]
    kept = ops.clean_trips(spark.createDataFrame(rows, TRIP_COLUMNS)).select("trip_id").collect()
    assert [r.trip_id for r in kept] == [1]


def test_revenue_counts_total_twice(spark):
    df = ops.add_revenue(spark.createDataFrame([_trip(1), _trip(2, tip=None)], TRIP_COLUMNS))
    got = {r.trip_id: r.Revenue for r in df.collect()}
    assert got[1] == pytest.approx(26.6) and got[2] is None


def test_labels_and_buckets(spark):
    rows = [_trip(i, payment=p, distance=d) for i, (p, d) in
            enumerate([(4, 1.0), (5, 1.01), (6, 10.0), (None, 10.01), (1, None)])]
    df = spark.createDataFrame(rows, TRIP_COLUMNS)
    labels = [r.payment_description for r in ops.payment_labels(df).orderBy("trip_id").collect()]
    buckets = [r.distance_bucket for r in ops.distance_buckets(df).orderBy("trip_id").collect()]
    assert labels == ["Dispute", "Other", "Other", "Other", "Credit Card"]
    assert buckets == ["0-1 miles", "1-3 miles", "5-10 miles", "10+ miles", "10+ miles"]


def test_recent_includes_exact_boundary(spark):
    latest = dt.datetime(2020, 1, 31, 23, 0, 0)
    rows = [_trip(1, pickup=latest), _trip(2, pickup=latest - dt.timedelta(seconds=10), zone=7),
            _trip(3, pickup=latest - dt.timedelta(seconds=11), zone=9)]
    got = {r.PULocationID for r in ops.recent_pickups(spark.createDataFrame(rows, TRIP_COLUMNS), 10).collect()}
    assert got == {1, 7}


def test_running_count_splits_hot_type_and_copies(spark):
    base = dt.datetime(2020, 1, 1)
    rows = [_trip(i, pickup=base + dt.timedelta(seconds=37 * i), payment=1 + (i % 7 == 0)) for i in range(300)]
    rows += [_trip(5, pickup=base + dt.timedelta(seconds=185))] * 7
    df = spark.createDataFrame(rows, TRIP_COLUMNS)
    got = ops.running_payment_count(df)
    by_type = {}
    for r in got.collect():
        by_type.setdefault(r.payment_type, []).append((r.tpep_pickup_datetime, r.trip_id, r.moving_payment_count))
    for payment, seq in by_type.items():
        seq.sort()
        assert [n for _, _, n in seq] == list(range(1, len(seq) + 1))
    assert sum(len(v) for v in by_type.values()) == len(rows)


def test_sample_hit_probability_example(spark):
    rows = [_trip(i, flag="Y" if i < 2 else "N") for i in range(5)]
    got = ops.sample_hit_probability(spark.createDataFrame(rows, TRIP_COLUMNS), k=2).collect()[0]
    assert (got.n, got.m, got.probability) == (5, 2, 0.7)
    none = ops.sample_hit_probability(spark.createDataFrame(rows, TRIP_COLUMNS), k=6).collect()[0]
    assert none.probability is None
    tie = spark.range(1600).selectExpr("1 PULocationID", "if(id = 0, 'Y', 'N') store_and_fwd_flag")
    assert ops.sample_hit_probability(tie, k=2).first().probability == 0.0013  # 2 of 1600, exactly 0.00125


def test_reports_prune_and_push_filters(spark, sf_dir):
    plan = plan_text(jobs.fare_by_vendor(spark, sf_dir))
    assert "PushedFilters" in plan and "fare_amount" in plan
    assert "ReadSchema: struct<VendorID:int,tpep_pickup_datetime" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_top_vendors_pushes_time_range(spark, sf_dir):
    plan = plan_text(jobs.top_vendors_on_date(spark, sf_dir))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2020-01-15" in plan and "LessThan(tpep_pickup_datetime,2020-01-16" in plan


def test_calendar_rules(spark):
    df = spark.createDataFrame([(dt.date(d[0], d[1], d[2]),) for d in
                                [(2020, 1, 25), (2090, 2, 1), (2000, 3, 1), (1900, 6, 1)]], "d date")
    from tollgate.functions.calendar import is_leap_year, last_saturday_of_month

    got = df.select(is_leap_year(F.year("d")).alias("leap"), last_saturday_of_month("d").alias("sat")).collect()
    assert [r.leap for r in got] == [True, False, True, False]
    assert got[0].sat == dt.date(2020, 1, 25)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_single_pass_reports_match_sql(spark, sf_dir, odd_dir, check_sql, folder):
    from tollgate.operators.trip_cube import report_cube, reports_from_cube

    data = sf_dir if folder == "sf0.01" else odd_dir
    reports = reports_from_cube(report_cube(ops.prepare_trips(jobs.load_trips(spark, data))))
    assert len(reports) == 9
    for name, report in reports.items():
        check_sql(report, CASES[name], data)
        assert report.columns == getattr(jobs, name)(spark, data).columns, name


def test_single_pass_reads_trips_once(spark, sf_dir):
    from tollgate.operators.trip_cube import report_cube

    plan = plan_text(report_cube(ops.prepare_trips(jobs.load_trips(spark, sf_dir))))
    import re

    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1 and "Expand" in plan


def test_both_analysis_plans_write_the_same_reports(spark, sf_dir, tmp_path):
    from tests.compare import assert_same_rows
    from tollgate.plans.trip_analysis import advanced_trip_analysis

    one = advanced_trip_analysis(jobs.load_trips(spark, sf_dir), str(tmp_path / "one"))
    nine = advanced_trip_analysis(jobs.load_trips(spark, sf_dir), str(tmp_path / "nine"), single_pass=False)
    for name in one.reports:
        assert_same_rows(spark.read.parquet(str(tmp_path / "one" / name)),
                         [tuple(r) for r in spark.read.parquet(str(tmp_path / "nine" / name)).collect()])
    assert_same_rows(one.trips, [tuple(r) for r in nine.trips.collect()])


def test_reports_by_band_day_and_route(spark):
    """Cases worked by hand; 2020-01-05 was a Sunday."""
    from tollgate.operators import trips as ops

    rows = [("2020-01-05 08:10:00", 1, 10.0, 1.0, 1, 2, 1), ("2020-01-05 08:50:00", 1, 20.0, 1.0, 1, 2, 1),
            ("2020-01-05 08:00:00", 2, 30.0, 2.0, 2, 1, 3), ("2020-01-06 09:00:00", None, None, 20.0, None, 1, 1)]
    trips = spark.createDataFrame(rows, "at string, VendorID int, Revenue double, trip_distance double, PULocationID int, "
                                        "DOLocationID int, passenger_count int").selectExpr(
        "*", "cast(at AS timestamp_ntz) AS tpep_pickup_datetime")
    bands = {tuple(r)[:3]: tuple(r)[3:] for r in ops.surge_by_time_bands(trips).collect()}
    assert bands[1, 8, "0-1 miles"][:2] == (15.0, 2) and abs(bands[1, 8, "0-1 miles"][2] - 50 ** 0.5) < 1e-9
    assert bands[1, 8, "1-3 miles"] == (15.0, 1, None) and bands[2, 9, "10+ miles"] == (None, 1, None)
    shares = {tuple(r)[:2]: tuple(r)[2:] for r in ops.vendor_daily_share(trips).collect()}
    assert shares == {("2020-01-05", 1): (2, 30.0, 66.67, 50.0), ("2020-01-05", 2): (1, 30.0, 33.33, 50.0),
                      ("2020-01-06", None): (1, None, 100.0, None)}
    routes = [tuple(r) for r in ops.route_revenue_top(trips).collect()]
    assert routes == [(1, 2, 30.0, 2, 2, 1.0), (2, 1, 30.0, 3, 1, 2.0), (None, 1, None, 1, 1, 20.0)]
