"""Idempotent micro-batch output.

Each micro-batch is written to its own ``batch_id=<n>`` folder with overwrite, so a
batch replayed after a failure replaces its own earlier output instead of adding to
it. Readers see the union of all batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


def batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def replace_writer(target: str) -> Callable[[DataFrame, int], None]:
    """For complete-mode results: every batch replaces the whole (small) result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def read_batches(spark: SparkSession, target: str, schema, before: int | None = None) -> DataFrame:
    """The union of all batch folders under ``target`` (empty if none), or of those ``before`` a batch."""
    try:
        batches = spark.read.parquet(target)
        return (batches if before is None else batches.where(F.col(BATCH_COLUMN) < before)).drop(BATCH_COLUMN)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run(query_builder, once: bool = True, every: str | None = None):
    """Start a stream; in one-shot mode process everything available and wait for it."""
    writer = query_builder.trigger(availableNow=True) if once else query_builder.trigger(processingTime=every)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
