"""Relational report jobs over the city, station and contest tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import quantiles
from tollgate.operators import relational as ops
from tollgate.tables import read_table


def select_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city row."""
    return ops.select_all(read_table(spark, data_dir, "city"))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and state of every station."""
    return ops.select_columns(read_table(spark, data_dir, "station"), ("city", "state"))


def filter_by_id(spark: SparkSession, data_dir: str, city_id: int = 1661) -> DataFrame:
    """The city with the given id."""
    return ops.filter_equals(read_table(spark, data_dir, "city"), "id", city_id)


def filter_by_country(spark: SparkSession, data_dir: str, code: str = "JPN") -> DataFrame:
    """The cities of one country code."""
    return ops.filter_equals(read_table(spark, data_dir, "city"), "countrycode", code)


def distinct_even_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city names of stations with an even id."""
    return ops.distinct_even_ids(read_table(spark, data_dir, "station"))


def vowel_bounded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station city names that start and end with a vowel."""
    return ops.vowel_bounded_names(read_table(spark, data_dir, "station"))


def floored_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor of the mean city population."""
    return ops.floored_average(read_table(spark, data_dir, "city"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many station city entries repeat an earlier one."""
    return ops.duplicate_count(read_table(spark, data_dir, "station"))


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest minus smallest city population."""
    return ops.value_range(read_table(spark, data_dir, "city"))


def bounding_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagonal of the stations' latitude/longitude bounding box."""
    return ops.bounding_diagonal(read_table(spark, data_dir, "station"))


def upper_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact upper median of station latitudes."""
    return quantiles.upper_median(read_table(spark, data_dir, "station"), "lat_n", "median_lat_n")


def approx_upper_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of station latitudes from mergeable sketches."""
    return quantiles.approx_upper_median(read_table(spark, data_dir, "station"), "lat_n", "median_lat_n")


def sorted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hacker names in code-point order."""
    return ops.sorted_names(read_table(spark, data_dir, "hackers"))


def shortest_and_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station cities with the shortest and the longest names."""
    return ops.shortest_and_longest(read_table(spark, data_dir, "station"))


def cities_in_continent(spark: SparkSession, data_dir: str, continent: str = "Africa") -> DataFrame:
    """Names of cities on one continent."""
    return ops.cities_in_continent(read_table(spark, data_dir, "city"), read_table(spark, data_dir, "country"),
                                   continent)


def avg_population_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor of the mean city population per continent."""
    return ops.avg_population_by_continent(read_table(spark, data_dir, "city"),
                                           read_table(spark, data_dir, "country"))


def full_score_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hackers with more than one full-score submission."""
    return ops.full_score_competitors(*(read_table(spark, data_dir, t) for t in
                                        ("hackers", "submissions", "challenges", "difficulty")))


def contest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hackers ranked by the sum of their best score per challenge."""
    return ops.contest_leaderboard(read_table(spark, data_dir, "hackers"), read_table(spark, data_dir, "submissions"))
