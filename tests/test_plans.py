"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from tests.compare import plan_text
from tollgate.plans import sequence_jobs, relational_reports, trip_reports
from tollgate.operators import sequences
from pyspark.sql import functions as F

TABLE_JOBS = [(trip_reports, n) for n in (
    "clean_trips", "trip_revenue", "passengers_by_area", "fare_by_vendor", "running_payment_count",
    "payment_mode_summary", "top_vendors_on_date", "top_routes", "recent_pickups", "revenue_trend",
    "vendor_market_share", "peak_hours", "pickup_hotspots", "dropoff_hotspots", "payment_type_stats",
    "payment_labels", "distance_buckets", "distance_bucket_stats", "surge_by_time", "passenger_group_stats",
    "trip_summary", "calendar_flags", "sample_hit_probability", "trip_quality_report", "dedupe_trip_records")]
TABLE_JOBS += [(relational_reports, n) for n in (
    "select_all", "distinct_even_ids", "vowel_bounded_names", "floored_average", "duplicate_count",
    "bounding_diagonal", "approx_upper_median", "sorted_names", "shortest_and_longest", "cities_in_continent",
    "avg_population_by_continent", "full_score_competitors", "contest_leaderboard")]
TABLE_JOBS += [(sequence_jobs, n) for n in (
    "run_lengths", "dedup_within_blocks", "apply_removals", "mean_score_per_key", "distinct_average",
    "capitalize_names", "wrap_documents")]


@pytest.mark.parametrize("module,name", TABLE_JOBS, ids=[n for _, n in TABLE_JOBS])
def test_no_python_and_codegen(spark, sf_dir, module, name):
    plan = plan_text(getattr(module, name)(spark, sf_dir))
    for slow in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan, (name, slow)


def test_trip_scans_read_only_needed_columns(spark, sf_dir):
    plan = plan_text(trip_reports.passengers_by_area(spark, sf_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "total_amount" not in schema and "RatecodeID" not in schema and "store_and_fwd_flag" not in schema


def test_only_grouped_rows_reach_a_single_partition(spark, sf_dir):
    df = trip_reports.vendor_market_share(spark, sf_dir)
    jvm = spark.sparkContext._jvm
    lines = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple").splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert single and all("HashAggregate" in lines[i + 1] and "partial_" not in lines[i + 1] for i in single)


def test_allocation_ranks_only_the_slice_in_which_stock_runs_out(spark):
    requests = spark.range(100).select((F.col("id") % 5).alias("item"), F.col("id").cast("double").alias("price"),
                                       F.timestamp_seconds("id").alias("ts"), F.col("id").alias("event_id"))
    stock = spark.range(5).select(F.col("id").alias("item"), F.lit(3).alias("stock"))
    result = sequences.allocate_stock(requests, stock)
    assert result.collect()[0].filled_requests == 15
    lines = result._jdf.queryExecution().optimizedPlan().toString().splitlines()
    ranking = next(i for i, line in enumerate(lines) if "row_number()" in line)
    ranked = next(line for line in lines[ranking + 1:] if "Project" not in line)
    assert "Join Inner" in ranked and "_slice" in ranked


def test_latest_pickup_stays_in_the_plan(spark, sf_dir):
    plan = plan_text(trip_reports.recent_pickups(spark, sf_dir))
    assert "Subquery" in plan
