"""Exact and approximate order statistics that scale past one task's memory.

``percentile_disc`` and ``median`` keep every value of a group in one buffer. The
exact statistic here narrows the value range with histogram passes instead: each
pass is a distributed aggregation that returns only ``bins`` counts, so only bin
boundaries and counts reach the driver, never values. The single projected column
is kept in memory (spilling to disk) across the passes; a lost block is recomputed
from the scan.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _range_stats(values: DataFrame, lo: float, hi: float, bins: int) -> list:
    width = F.lit(hi / 2 - lo / 2)  # halves, as the full width may exceed the largest double
    bin_id = F.when(width == 0, F.when(F.col("v") > lo, 1).otherwise(0)).otherwise(  # neighbours too small to halve
        F.least(F.floor((F.col("v") / 2 - F.lit(lo / 2)) / width * bins), F.lit(bins - 1)))
    return (values.where(F.col("v").between(lo, hi))
            .groupBy(bin_id.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .orderBy("b").collect())


def kth_smallest(values: DataFrame, column: str, rank, bins: int = 1024):
    """The value at zero-based ``rank`` of the non-null column sorted ascending.

    ``rank`` may be a function of the number of values, which the first pass counts.
    NaN counts as a value larger than every number, as in Spark's ordering. Each pass
    leaves the range between two neighbouring bin edges, so it ends at a single value.
    """
    raw = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    least, most = F.lit(float("-inf")), F.lit(float("inf"))
    finite = ~F.isnan("v") & (F.col("v") > least) & (F.col("v") < most)
    first = raw.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.isnan("v")).alias("nan"),
                    F.count_if(F.col("v") == least).alias("below"), F.count_if(F.col("v") == most).alias("above"),
                    F.min(F.when(finite, F.col("v"))).alias("lo"),
                    F.max(F.when(finite, F.col("v"))).alias("hi")).collect()[0]
    if callable(rank):
        rank = rank(first.n)
    if first.n == 0 or rank >= first.n or rank < 0:
        return None
    if rank >= first.n - first.nan:
        return float("nan")
    if rank >= first.n - first.nan - first.above:
        return float("inf")
    if rank < first.below:
        return float("-inf")
    v = raw.where(finite).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lo, hi, r = first.lo, first.hi, rank - first.below
        while lo != hi:
            seen = 0
            for row in _range_stats(v, lo, hi, bins):
                if r < seen + row.n:
                    lo, hi, r = row.lo, row.hi, r - seen
                    break
                seen += row.n
        return lo
    finally:
        v.unpersist()


def upper_median(values: DataFrame, column: str, output: str, digits: int = 4) -> DataFrame:
    """One row: the value at zero-based position floor(n / 2), rounded; null when empty."""
    answer = kth_smallest(values, column, lambda n: n // 2)
    spark = values.sparkSession
    return spark.range(1).select(F.round(F.lit(answer).cast("double"), digits).alias(output))


def approx_upper_median(values: DataFrame, column: str, output: str, accuracy: int = 100_000) -> DataFrame:
    """One row: an input value whose rank is within about n / accuracy of the median.

    ``percentile_approx`` merges fixed-size sketches from every partition, so memory
    does not grow with the data.
    """
    return values.agg(F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy).alias(output))
