"""Ingest each new CSV file under a folder tree exactly once.

A ledger beside the stream's checkpoint lists the files that each micro-batch read. The next one reads what the listing has beyond
it, so files with old modification times are found too, and the names of all files are never held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tollgate.sources.landing import list_files
from tollgate.streaming.changed_files import read_chosen_files
from tollgate.streaming.sinks import batch_writer, read_batches, run
from tollgate.tables import write_once

# Files may land with old modification times; never skip them for their age.
NO_AGE_LIMIT = "3650000d"


def text_schema(columns: Sequence[str]) -> StructType:
    """A schema of text columns."""
    return StructType([StructField(c, StringType()) for c in columns])


def csv_file_stream(spark: SparkSession, root: str, columns: Sequence[str], glob: str = "*.csv",
                    files_per_batch: int | None = None, max_file_age: str = NO_AGE_LIMIT) -> DataFrame:
    """A stream of the records of new files matching ``glob`` at any depth under ``root``, for queries of your own.

    The stream remembers the names of files up to ``max_file_age`` older than the newest one and skips files
    older than that. Where files always arrive fresh, a limit such as ``30d`` keeps that memory small.
    """
    reader = (spark.readStream.schema(text_schema(columns)).option("header", True)
              .option("escape", "\\").option("recursiveFileLookup", True).option("pathGlobFilter", glob)
              .option("maxFileAge", max_file_age))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(root)


def ingest_new_files(spark: SparkSession, root: str, columns: Sequence[str], target: str, checkpoint: str,
                     once: bool = True, every: str = "1 minute", glob: str = "*.csv"):
    """Append the records of files not seen before to ``target``, one folder per batch.

    The folder ``checkpoint`` remembers which files were read, so a restart neither rereads nor skips a file. A batch that
    failed is repeated into its own folder. Files are known by their path: later changes are not read. Returns the
    streaming query, which looks for files at once or every so often.
    """
    ledger = f"{checkpoint.rstrip('/')}/files-read"
    write, note = batch_writer(target), batch_writer(ledger)

    def ingest(tick: DataFrame, batch_id: int) -> None:
        session = tick.sparkSession
        known = read_batches(session, ledger, text_schema(["file_path"]), before=batch_id)
        new = write_once(list_files(session, root, glob).select("file_path").join(known, "file_path", "left_anti"), "new-files")
        if not new.isEmpty():
            write(read_chosen_files(session, root, new, columns, glob).drop("file_path"), batch_id)
            note(new, batch_id)

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    return run(ticks.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint), once, every)


def ingested_rows(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """All rows ingested into ``target`` so far."""
    return read_batches(spark, target, text_schema(columns))
