"""Typed import of a CSV folder tree into the ImportedData table, with retries.

The raw records are converted column by column with built-in expressions (a value
that does not convert becomes null and the row is kept) and written as a full
replacement of the target, so a retried or repeated import leaves every record once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Timer

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.sources.csv import read_csv_tree

# Columns of the import files, in file order.
IMPORT_COLUMNS = ("RecordId", "Name", "Amount", "IsActive", "CreatedAt", "Notes")
NAME_LENGTH = 50
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def read_import_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every .csv record under ``root``, values as text."""
    return read_csv_tree(spark, root, IMPORT_COLUMNS)


def convert_records(raw: DataFrame) -> DataFrame:
    """Cast raw text records to the ImportedData types."""
    flag = F.lower(F.col("IsActive"))
    return raw.select(
        F.col("RecordId").try_cast("bigint").alias("RecordId"),
        F.substring(F.col("Name"), 1, NAME_LENGTH).alias("Name"),
        F.when(F.col("Amount").rlike(NUMBER_TEXT), F.col("Amount").try_cast("double")).alias("Amount"),
        F.when(flag == "true", F.lit(True)).when(flag == "false", F.lit(False)).alias("IsActive"),
        F.when(F.col("CreatedAt").rlike(TIMESTAMP_TEXT), F.col("CreatedAt").try_cast("timestamp_ntz")).alias("CreatedAt"),
        F.col("Notes"),
    )


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancels the Spark jobs started inside the block once ``seconds`` have passed; they then fail."""
    context, tag = spark.sparkContext, f"limited-{uuid.uuid4().hex}"
    timer = Timer(max(seconds, 0), context.cancelJobsWithTag, [tag])
    timer.daemon = True
    context.addJobTag(tag)
    timer.start()
    try:
        yield
    finally:
        timer.cancel()
        context.removeJobTag(tag)


def with_retries(action: Callable[[], None], retries: int = 3, interval_seconds: float = 30.0,
                 timeout_seconds: float = 12 * 3600.0, failure_wait_seconds: float = 5.0,
                 sleep: Callable[[float], None] = time.sleep) -> int:
    """Run ``action``; on failure retry up to ``retries`` times, ``interval_seconds`` apart,
    within ``timeout_seconds``. After the last failure wait ``failure_wait_seconds`` and
    re-raise. Returns the number of attempts used."""
    started = time.monotonic()
    attempt = 0
    while True:
        attempt += 1
        try:
            action()
            return attempt
        except Exception:
            out_of_time = time.monotonic() - started + interval_seconds > timeout_seconds
            if attempt > retries or out_of_time:
                sleep(failure_wait_seconds)
                raise
            sleep(interval_seconds)


def resilient_import(spark: SparkSession, root: str, target: str, retries: int = 3,
                     interval_seconds: float = 30.0, timeout_seconds: float = 12 * 3600.0,
                     failure_wait_seconds: float = 5.0, before_write: Callable[[int], None] | None = None) -> DataFrame:
    """Import the tree's records into the Parquet table at ``target``; return it read back.

    A write that still runs after ``timeout_seconds`` in all is cancelled.

    ``before_write`` is called with the attempt number before each write (used to
    inject failures in recovery drills).
    """
    records = convert_records(read_import_tree(spark, root))
    attempts = {"n": 0}
    deadline = time.monotonic() + timeout_seconds

    def write() -> None:
        attempts["n"] += 1
        if before_write is not None:
            before_write(attempts["n"])
        with time_limit(spark, deadline - time.monotonic()):
            records.write.mode("overwrite").parquet(target)

    with_retries(write, retries, interval_seconds, timeout_seconds, failure_wait_seconds)
    return spark.read.parquet(target)
