"""Refresh a target from a growing Parquet source on a timer, resuming from a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollgate.streaming.sinks import batch_writer, read_batches, run

# Timer choices; a daily run at a set clock time is started from outside in one-shot mode.
SCHEDULES = {"minutes": "{n} minutes", "hourly": "1 hour", "daily": "1 day"}


def trigger_interval(schedule: str = "minutes", minutes: int = 30) -> str:
    """The processing-time interval of a schedule."""
    return SCHEDULES[schedule].format(n=minutes)


def refresh_from_source(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                        once: bool = True, schedule: str = "minutes", minutes: int = 30,
                        interval: str | None = None):
    """Each trigger appends the source rows that arrived since the previous one.

    The timer is ``schedule`` ('minutes' every ``minutes``, 'hourly' or 'daily'), or
    any Spark interval string given as ``interval``; ``once`` processes what is
    available and stops.
    """
    stream = spark.readStream.schema(schema).parquet(source)
    builder = stream.writeStream.foreachBatch(batch_writer(target)).option("checkpointLocation", checkpoint)
    return run(builder, once, interval or trigger_interval(schedule, minutes))


def refreshed_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All rows written to ``target`` so far."""
    return read_batches(spark, target, schema)
