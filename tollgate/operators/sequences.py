"""Operators over ordered rows per key: runs, blocks and first-come allocation.

Per-key order is handled by the slice-based helpers in ``ordering`` so that one
key with a large share of the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.operators.ordering import id_slice, number_rows, number_runs, time_slice


def run_lengths(rows: DataFrame, key: str = "hacker_id", order: str = "submission_id",
                value: str = "challenge_id", slice_width: int = 100_000) -> DataFrame:
    """Collapse consecutive equal values per key into (run_no, value, run_length) runs."""
    numbered = number_runs(rows.select(key, order, value), [key], [order], id_slice(order, slice_width), value,
                           "run_no")
    return (numbered.groupBy(key, "run_no")
            .agg(F.first(value).alias(value), F.count(F.lit(1)).alias("run_length"))
            .select(key, F.col("run_no").cast("int").alias("run_no"), value, "run_length"))


def dedup_within_blocks(rows: DataFrame, k: int = 3, key: str = "hacker_id", order: str = "submission_id",
                        value: str = "challenge_id", slice_width: int = 100_000) -> DataFrame:
    """Cut each key's ordered rows into blocks of ``k``; keep each value's first row per block."""
    if k < 1:
        raise ValueError("block size must be at least 1")
    numbered = number_rows(rows.select(key, order, value), [key], [order], id_slice(order, slice_width), "_n")
    blocks = numbered.withColumn("block", F.floor((F.col("_n") - 1) / k) + 1)
    return (blocks.groupBy(key, "block", value)
            .agg(F.min(order).alias(order))
            .select(key, F.col("block").cast("bigint").alias("block"), order, value))


def allocate_stock(requests: DataFrame, stock: DataFrame, item: str = "item", price: str = "price",
                   order=("ts", "event_id"), slice_seconds: int = 60) -> DataFrame:
    """Fill one-unit requests in arrival order while each item's stock lasts.

    Returns one row: ``filled_requests`` and ``revenue`` (sum of filled prices, 0 if none).
    Requests without an arrival time are served after all timed ones.

    Requests are counted and summed per item and time slice. Slices that the stock covers
    whole are taken from these sums; only the slice in which an item's stock runs out has
    its requests ranked.
    """
    stock = stock.select(F.col(item), F.coalesce(F.col("stock"), F.lit(0)).alias("_stock"))
    untimed_last = F.coalesce(time_slice(requests, order[0], slice_seconds), F.lit(2 ** 62))
    wanted = requests.join(stock.select(item), item, "left_semi").withColumn("_slice", untimed_last)
    slices = wanted.groupBy(item, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.sum(price).alias("_sum"))
    before = F.sum("_n").over(Window.partitionBy(item).orderBy("_slice")) - F.col("_n")
    slices = slices.withColumn("_before", before).join(stock, item)
    whole = slices.where(F.col("_before") + F.col("_n") <= F.col("_stock")).select("_n", "_sum")

    last = slices.where((F.col("_before") < F.col("_stock")) & (F.col("_before") + F.col("_n") > F.col("_stock")))
    arrival = Window.partitionBy(item, "_slice").orderBy(*(F.col(c).asc_nulls_last() for c in order))
    ranked = wanted.join(last.select(item, "_slice", (F.col("_stock") - F.col("_before")).alias("_left")), [item, "_slice"])
    partly = ranked.withColumn("_rank", F.row_number().over(arrival)).where(F.col("_rank") <= F.col("_left"))
    filled = whole.unionAll(partly.select(F.lit(1).cast("bigint"), price))
    return filled.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("filled_requests"),
                      F.coalesce(F.sum("_sum"), F.lit(0.0)).cast("double").alias("revenue"))
