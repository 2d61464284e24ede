"""Relational reports against their reference SQL, and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tollgate.operators import quantiles
from tollgate.operators import relational as ops
from tollgate.operators import relational_sql as S
from tollgate.plans import relational_reports as jobs

CASES = {
    "select_all": S.SELECT_ALL_SQL,
    "select_columns": S.SELECT_COLUMNS_SQL,
    "filter_by_id": S.FILTER_BY_ID_SQL,
    "filter_by_country": S.FILTER_BY_COUNTRY_SQL,
    "distinct_even_ids": S.DISTINCT_EVEN_IDS_SQL,
    "vowel_bounded_names": S.VOWEL_BOUNDED_NAMES_SQL,
    "floored_average": S.FLOORED_AVERAGE_SQL,
    "duplicate_count": S.DUPLICATE_COUNT_SQL,
    "value_range": S.VALUE_RANGE_SQL,
    "bounding_diagonal": S.BOUNDING_DIAGONAL_SQL,
    "upper_median": S.UPPER_MEDIAN_SQL,
    "shortest_and_longest": S.SHORTEST_AND_LONGEST_SQL,
    "cities_in_continent": S.CITIES_IN_CONTINENT_SQL,
    "avg_population_by_continent": S.AVG_POPULATION_BY_CONTINENT_SQL,
    "full_score_competitors": S.FULL_SCORE_COMPETITORS_SQL,
    "contest_leaderboard": S.CONTEST_LEADERBOARD_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf_dir, check_sql, name):
    check_sql(getattr(jobs, name)(spark, sf_dir), CASES[name], sf_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_on_odd_rows(spark, odd_dir, check_sql, name):
    check_sql(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)


def test_ordered_reports_keep_order(spark, sf_dir, check_sql):
    check_sql(jobs.sorted_names(spark, sf_dir), S.SORTED_NAMES_SQL, sf_dir, ordered=True)
    check_sql(jobs.contest_leaderboard(spark, sf_dir), S.CONTEST_LEADERBOARD_SQL, sf_dir, ordered=True)
    check_sql(jobs.full_score_competitors(spark, sf_dir), S.FULL_SCORE_COMPETITORS_SQL, sf_dir, ordered=True)


def test_small_aggregates(spark):
    df = spark.createDataFrame([(-1,), (-2,)], "population bigint")
    assert ops.floored_average(df).collect()[0][0] == -2
    st = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "city string")
    assert ops.duplicate_count(st).collect()[0][0] == 1


def test_upper_median_takes_upper_value(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "lat_n double")
    assert quantiles.upper_median(df, "lat_n", "m").collect()[0].m == 3.0
    empty = spark.createDataFrame([(None,)], "lat_n double")
    assert quantiles.upper_median(empty, "lat_n", "m").collect()[0].m is None


def test_rank_search_puts_nan_last(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (2.0,), (None,)], "x double")
    assert quantiles.kth_smallest(df, "x", 1) == 2.0
    assert quantiles.kth_smallest(df, "x", lambda n: n - 1) != quantiles.kth_smallest(df, "x", lambda n: n - 1)


def test_exact_rank_search_with_heavy_repeats(spark):
    values = [float(i % 7) for i in range(500)] + [3.5] * 900 + [1e9, -1e9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(values)
    for rank in (0, 1, 250, 700, 1401):
        assert quantiles.kth_smallest(df, "x", rank, bins=4) == ordered[rank]


def test_approx_median_within_rank_bound(spark, sf_dir):
    import duckdb

    got = jobs.approx_upper_median(spark, sf_dir).collect()[0].median_lat_n
    path = f"{sf_dir}/station.parquet"
    values = [r[0] for r in duckdb.sql(f"SELECT lat_n FROM '{path}' WHERE lat_n IS NOT NULL ORDER BY 1").fetchall()]
    n = len(values)
    slack = -(-n // 1000)
    assert got in values[max(0, n // 2 - slack): n // 2 + slack + 1]


def test_shortest_and_longest_single_row_when_equal(spark):
    df = spark.createDataFrame([("bb",), ("aa",), ("cc",)], "city string")
    assert [tuple(r) for r in ops.shortest_and_longest(df).collect()] == [("aa", 2)]


def test_vowels_are_case_insensitive_ascii_only(spark):
    df = spark.createDataFrame([("Ana",), ("a",), ("Åsa",), (" ana",), ("Otto",), ("Eve",)], "city string")
    got = sorted(r.city for r in ops.vowel_bounded_names(df).collect())
    assert got == ["Ana", "Eve", "Otto", "a"]


def test_grade_report_bands(spark):
    students = spark.createDataFrame([("x", 85), ("y", 12), ("z", 85), ("w", 100)], "name string, marks int")
    grades = spark.createDataFrame([(g, (g - 1) * 10, (g - 1) * 10 + 9) for g in range(1, 11)] + [(11, 100, 100)],
                                   "grade int, min_mark int, max_mark int")
    got = [tuple(r) for r in ops.grade_report(students, grades).collect()]
    assert got == [("w", 11, 100), ("x", 9, 85), ("z", 9, 85), (None, 2, 12)]


def test_cheapest_group_lost_to_evil(spark):
    wands = spark.createDataFrame([(1, 10, 5, 3), (2, 11, 9, 3)], "id bigint, code bigint, coins_needed bigint, power int")
    props = spark.createDataFrame([(10, 4, 1), (11, 4, 0)], "code bigint, age int, is_evil int")
    assert ops.cheapest_per_group(wands, props).count() == 0


def test_full_score_counts_repeats(spark):
    hackers = spark.createDataFrame([(1, "a")], "hacker_id bigint, name string")
    subs = spark.createDataFrame([(1, 7, 30), (1, 7, 30)], "hacker_id bigint, challenge_id bigint, score int")
    ch = spark.createDataFrame([(7, 2)], "challenge_id bigint, difficulty_level int")
    diff = spark.createDataFrame([(2, 30)], "difficulty_level int, score int")
    assert [r.hacker_id for r in ops.full_score_competitors(hackers, subs, ch, diff).collect()] == [1]


def test_no_python_in_plans(spark, sf_dir):
    from tests.compare import plan_text

    for name in CASES:
        plan = plan_text(getattr(jobs, name)(spark, sf_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name
    assert F is not None


def test_sort_spreads_identical_names(spark):
    rows = [("same",)] * 3000 + [(f"n{i:04d}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string").repartition(6)
    out = ops.sorted_names(df)
    assert [r.name for r in out.collect()] == sorted(r[0] for r in rows)
    # small test data: keep adaptive execution from merging the sort's partitions
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 1 and max(sizes) < 3000


def test_median_among_infinities(spark):
    from tollgate.operators.quantiles import kth_smallest

    values = [float("-inf"), -1.7e308, -2.0, 3.0, 1.7e308, float("inf"), float("inf"), float("nan")]
    table = spark.createDataFrame([(v,) for v in reversed(values)], "v double")
    found = [kth_smallest(table, "v", i, bins=4) for i in range(7)]
    assert found == values[:7]


def test_rank_search_ends_among_the_smallest_doubles(spark):
    values = [n * 5e-324 for n in range(1, 9)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert [quantiles.kth_smallest(table, "v", i, bins=4) for i in range(8)] == values


def test_floored_means_are_exact(spark):
    from tollgate.operators import relational

    def mean(*values):
        table = spark.createDataFrame([(v,) for v in values], "population bigint")
        return relational.floored_average(table).first()[0]

    assert mean(2 ** 53 + 1) == 2 ** 53 + 1
    assert (mean(-1, -2), mean(1, 2), mean(-3, None), mean(None)) == (-2, 1, -3, None)
