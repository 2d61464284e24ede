"""Fare estimates: accuracy on unseen trips, missing values, and what an estimate may depend on."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from tests.test_reports_by_hand import trip
from tests.test_trip_reports import TRIP_COLUMNS
from tollgate.operators import fares
from tollgate.plans import table_jobs
from tollgate.tables import read_table


def estimates(trips, folder):
    return [row.estimated_fare for row in fares.estimate_fares(trips, folder).orderBy("trip_id").collect()]


@pytest.fixture(scope="module")
def metered(spark, tmp_path_factory):
    """A model of invented trips that cost 3 and 2 a mile; two mistyped fares must not matter."""
    rows = [trip(n, miles=1.0 + n % 50, fare=5.0 + 2 * (n % 50)) for n in range(1000)]
    rows += [trip(1000, miles=2.0, fare=1e6), trip(1001, miles=3.0, fare=float("nan"))]
    folder = str(tmp_path_factory.mktemp("fares") / "model")
    fares.learn_fares(spark.createDataFrame(rows, TRIP_COLUMNS), folder)
    return folder


def test_a_metered_fare_is_found_despite_mistyped_ones(spark, metered):
    asked = spark.createDataFrame([trip(1, miles=10.0), trip(2, miles=200.0)], TRIP_COLUMNS)
    assert estimates(asked, metered) == pytest.approx([23.0, 403.0], abs=0.1)


def test_missing_values_still_get_an_estimate(spark, metered):
    asked = spark.createDataFrame([trip(1, miles=10.0), trip(2, miles=None), trip(3, miles=float("nan")), trip(4, miles=10.0, start=None),
                                   trip(5, miles=10.0, pickup=None), trip(6, miles=10.0, end=999)], TRIP_COLUMNS)
    asked = asked.unionAll(asked.limit(1).withColumns({"trip_id": F.lit(7).cast("long"), "RatecodeID": F.lit(None).cast("int")}))
    found = estimates(asked, metered)
    assert found[1] == found[2] and all(abs(fare - 23.0) < 0.1 for fare in found[:1] + found[3:])


def test_without_past_trips_every_estimate_is_zero(spark, tmp_path):
    asked = spark.createDataFrame([trip(1), trip(2, miles=None)], TRIP_COLUMNS)
    fares.learn_fares(asked.limit(0), str(tmp_path / "model"))
    assert estimates(asked, str(tmp_path / "model")) == [0.0, 0.0]


def test_unseen_trips_are_estimated_far_better_than_by_the_median_fare(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = table_jobs.estimate_fares(spark, folder).collect()
        past = read_table(spark, folder, "trips").where("trip_id % 10 <> 0")
        median = fares.clean_trips(past).agg(F.median("fare_amount")).first()[0]
        held_out = fares.clean_trips(read_table(spark, folder, "trips")).where("trip_id % 10 = 0")
        assert sorted(r.trip_id for r in rows) == sorted(r.trip_id for r in held_out.select("trip_id").collect())
        assert min(r.estimated_fare for r in rows) >= 0
        error = statistics.median(abs(r.estimated_fare - r.fare_amount) for r in rows)
        assert error <= 0.5 * statistics.median(abs(median - r.fare_amount) for r in rows)


def test_fares_and_dropoffs_of_estimated_trips_play_no_part(spark, sf_dir, tmp_path):
    trips = read_table(spark, sf_dir, "trips")
    ours = F.col("trip_id") % 10 == 0
    later = F.col("tpep_dropoff_datetime") + F.expr("interval 3 hours")
    trips.withColumns({"fare_amount": F.when(ours & (F.col("fare_amount") >= 0), 7.0).otherwise(F.col("fare_amount")),
                       "tpep_dropoff_datetime": F.when(ours, later).otherwise(F.col("tpep_dropoff_datetime"))}
                      ).write.parquet(str(tmp_path / "trips.parquet"))
    before, after = (sorted((r.trip_id, r.estimated_fare) for r in table_jobs.estimate_fares(spark, folder).collect())
                     for folder in (sf_dir, str(tmp_path)))
    assert before == after
