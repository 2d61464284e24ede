"""Sequence, set and text jobs over the contest, shop and document tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import sequences, sets, text
from tollgate.tables import read_table


def run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive submissions to one challenge, per hacker."""
    return sequences.run_lengths(read_table(spark, data_dir, "submissions"))


def dedup_within_blocks(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each challenge's first submission per block of ``k`` submissions, per hacker."""
    return sequences.dedup_within_blocks(read_table(spark, data_dir, "submissions"), k)


def apply_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the full scores of every difficulty level from each hacker's score set."""
    return sets.apply_removals(read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "difficulty"))


def mean_score_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean submission score per hacker, to two decimals."""
    return sets.mean_per_key(read_table(spark, data_dir, "submissions"))


def distinct_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the distinct prices per product category."""
    return sets.distinct_average(read_table(spark, data_dir, "shop_products"))


def capitalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hacker names with each space-separated word capitalised."""
    return text.capitalize_names(read_table(spark, data_dir, "hackers"))


def wrap_documents(spark: SparkSession, data_dir: str, width: int = 80) -> DataFrame:
    """Documents cut into numbered lines of at most ``width`` characters."""
    return text.wrap_documents(read_table(spark, data_dir, "documents"), width)
