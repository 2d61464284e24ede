"""Per-key set arithmetic and averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tollgate.functions.arithmetic import rounded_mean


def apply_removals(values: DataFrame, removals: DataFrame, key: str = "hacker_id", value: str = "score",
                   removal_value: str = "score") -> DataFrame:
    """Per key: the distinct non-null values, minus the removal list, summed (0 if none).

    Every key of ``values`` gets a row, even one whose values are all null or removed.
    """
    distinct_values = values.select(key, value).distinct()
    removed = removals.select(F.col(removal_value).alias("_removed")).where(F.col("_removed").isNotNull()).distinct()
    marked = distinct_values.join(removed, distinct_values[value] == removed["_removed"], "left")
    return marked.groupBy(key).agg(
        F.coalesce(F.sum(F.when(F.col("_removed").isNull(), F.col(value))), F.lit(0)).cast("bigint")
        .alias("remaining_sum"))


def mean_per_key(values: DataFrame, key: str = "hacker_id", value: str = "score", output: str = "mean_score",
                 digits: int = 2) -> DataFrame:
    """Mean of each key's non-null values, rounded half away from zero.

    Integer values are averaged exactly, so a mean of exactly x.xx5 always rounds up.
    """
    if isinstance(values.schema[value].dataType, IntegralType):
        grouped = values.groupBy(key).agg(F.sum(value).alias("_total"), F.count(value).alias("_n"))
        return grouped.select(key, rounded_mean(F.col("_total"), F.col("_n"), digits).cast("double").alias(output))
    return values.groupBy(key).agg(F.round(F.avg(value), digits).alias(output))


def distinct_average(values: DataFrame, key: str = "category", value: str = "price",
                     output: str = "avg_distinct_price") -> DataFrame:
    """Mean of each key's distinct values; duplicates are removed map-side first."""
    return values.select(key, value).distinct().groupBy(key).agg(F.avg(value).alias(output))
