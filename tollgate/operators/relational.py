"""Relational reports: filters, distinct values, joins and ranked lists.

Joins aggregate first where the question allows it (per-hacker totals are computed
before names are attached), so the large side is reduced map-side before any
shuffle; dimension tables are left to Spark's size-checked automatic broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.arithmetic import floored_mean
from tollgate.tables import write_once

VOWEL_BOUNDED = r"(?s)^[aeiouAEIOU](.*[aeiouAEIOU])?$"


def select_all(table: DataFrame) -> DataFrame:
    """Every row with every column, unchanged."""
    return table.select("*")


def select_columns(table: DataFrame, columns=("city", "state")) -> DataFrame:
    """Every row with only the named columns; duplicates kept."""
    return table.select(*columns)


def filter_equals(table: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (nulls never match)."""
    return table.where(F.col(column) == F.lit(value))


def distinct_even_ids(station: DataFrame, id_col: str = "id", value_col: str = "city") -> DataFrame:
    """Distinct values of rows whose id is even; null is one value."""
    return station.where(F.col(id_col) % 2 == 0).select(value_col).distinct()


def vowel_bounded_names(station: DataFrame, column: str = "city") -> DataFrame:
    """Distinct values whose first and last characters are vowels, either case."""
    return station.where(F.col(column).rlike(VOWEL_BOUNDED)).select(column).distinct()


def floored_average(table: DataFrame, column: str = "population", output: str = "avg_population") -> DataFrame:
    """One row: the floor of the mean of the non-null values."""
    return table.agg(floored_mean(column).alias(output))


def duplicate_count(table: DataFrame, column: str = "city") -> DataFrame:
    """One row: non-null count minus distinct count (exact comparison)."""
    return table.agg((F.count(column) - F.count_distinct(column)).alias("duplicate_count"))


def value_range(table: DataFrame, column: str = "population", output: str = "population_range") -> DataFrame:
    """One row: largest minus smallest non-null value."""
    return table.agg((F.max(column) - F.min(column)).alias(output))


def bounding_diagonal(station: DataFrame, x: str = "lat_n", y: str = "long_w") -> DataFrame:
    """Planar diagonal of the bounding box, rounded half away from zero to 4 places."""
    return station.agg(F.round(F.sqrt(F.pow(F.max(x) - F.min(x), 2) + F.pow(F.max(y) - F.min(y), 2)), 4)
                       .alias("diagonal"))


def copy_tiebreak() -> Column:
    """A unique, deterministic last sort key for rows read straight from a table.

    A global sort range-partitions on its keys, and equal keys share a partition; this
    key lets many identical rows spread over several sort tasks without changing
    the order of different rows.
    """
    return F.monotonically_increasing_id()


def sorted_names(table: DataFrame, column: str = "name") -> DataFrame:
    """Every value in binary (code-point) order, nulls first."""
    return (table.select(column, copy_tiebreak().alias("_tie"))
            .orderBy(F.asc_nulls_first(column), "_tie").select(column))


def shortest_and_longest(station: DataFrame, column: str = "city") -> DataFrame:
    """The shortest and the longest value (ties: smallest value), as a distinct union.

    One partial-aggregating pass: the minimum of (length, value) gives the shortest,
    the minimum of (-length, value) the longest.
    """
    named = station.where(F.col(column).isNotNull()).select(F.col(column).alias("v"), F.length(column).alias("n"))
    picks = named.agg(F.min(F.struct("n", "v")).alias("short"),
                      F.min(F.struct((-F.col("n")).alias("n"), "v")).alias("long"))
    both = picks.select(F.explode(F.array(
        F.struct(F.col("short.v").alias(column), F.col("short.n").alias("length")),
        F.struct(F.col("long.v").alias(column), (-F.col("long.n")).alias("length")))).alias("p"))
    return both.where(F.col("p").isNotNull() & F.col(f"p.{column}").isNotNull()).select(
        f"p.{column}", F.col("p.length").cast("int").alias("length")).distinct()


def cities_in_continent(city: DataFrame, country: DataFrame, continent: str = "Africa") -> DataFrame:
    """Names of cities whose country lies on ``continent`` (exact match); repeats kept."""
    codes = country.where(F.col("continent") == continent).select(F.col("code").alias("countrycode"))
    return city.join(codes, "countrycode", "left_semi").select("name")


def avg_population_by_continent(city: DataFrame, country: DataFrame) -> DataFrame:
    """Floor of the mean population per continent of matched countries."""
    matched = city.join(country.select(F.col("code").alias("countrycode"), "continent"), "countrycode", "inner")
    return matched.groupBy("continent").agg(floored_mean("population").alias("avg_population"))


def grade_report(students: DataFrame, grades: DataFrame, visible_from: int = 8, slot: int = 10) -> DataFrame:
    """Grade students by inclusive mark bands; hide names below ``visible_from``.

    The band join is a range join. Bands are cut into ``slot``-wide mark slots and
    joined on the slot, then checked exactly, so the join is an equi-join that needs
    neither a broadcast nor a nested loop. Sorted by grade descending, then the
    unmasked name, then marks.
    """
    slots = grades.select("grade", "min_mark", "max_mark", F.explode(F.sequence(
        F.floor(F.col("min_mark") / slot), F.floor(F.col("max_mark") / slot))).alias("slot"))
    placed = students.withColumn("slot", F.floor(F.col("marks") / slot)).withColumn("_tie", copy_tiebreak())
    joined = placed.join(slots, "slot", "inner").where(F.col("marks").between(F.col("min_mark"), F.col("max_mark")))
    return (joined.orderBy(F.desc("grade"), F.asc("name"), F.asc("marks"), "_tie")
            .select(F.when(F.col("grade") >= visible_from, F.col("name")).alias("name"),
                    F.col("grade").cast("int").alias("grade"), F.col("marks").cast("int").alias("marks")))


def full_score_competitors(hackers: DataFrame, submissions: DataFrame, challenges: DataFrame,
                           difficulty: DataFrame) -> DataFrame:
    """Hackers with more than one full-score submission, by that count then id."""
    full_scores = challenges.join(difficulty.withColumnRenamed("score", "full_score"), "difficulty_level", "inner") \
        .select("challenge_id", "full_score")
    hits = (submissions.join(full_scores, "challenge_id", "inner")
            .where(F.col("score") == F.col("full_score"))
            .groupBy("hacker_id").agg(F.count(F.lit(1)).alias("full_count"))
            .where(F.col("full_count") > 1))
    return (hits.join(hackers, "hacker_id", "inner")
            .orderBy(F.desc("full_count"), F.asc("hacker_id"))
            .select("hacker_id", "name"))


def contest_leaderboard(hackers: DataFrame, submissions: DataFrame) -> DataFrame:
    """Sum of each hacker's best score per challenge; positive totals only."""
    best = (submissions.where(F.col("score").isNotNull())
            .groupBy("hacker_id", "challenge_id").agg(F.max("score").alias("best")))
    totals = best.groupBy("hacker_id").agg(F.sum("best").cast("bigint").alias("total")).where(F.col("total") > 0)
    return (totals.join(hackers, "hacker_id", "inner")
            .orderBy(F.desc("total"), F.asc("hacker_id"))
            .select("hacker_id", "name", "total"))


def cheapest_per_group(wands: DataFrame, properties: DataFrame) -> DataFrame:
    """Non-evil wands priced at their (power, age) group's minimum, ties kept.

    The minimum is taken over all wands of the group, evil ones included. The minima are
    written first: Spark then knows how small they are and need not shuffle the wands to
    join them.
    """
    joined = wands.join(properties, "code", "inner")
    cheapest = write_once(joined.groupBy("power", "age").agg(F.min("coins_needed").alias("min_coins")), "minima")
    return (joined.where(F.col("is_evil") == 0)
            .join(cheapest, ["power", "age"], "inner")
            .where(F.col("coins_needed") == F.col("min_coins"))
            .orderBy(F.desc("power"), F.desc("age"), F.asc("id"))
            .select("id", "age", "coins_needed", "power"))
