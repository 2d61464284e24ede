"""Reading the named Parquet tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.session import work_folder


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder of shared storage and read it from there.

    Row numbers given before stay the same if a task is run again, and Spark knows the table's size,
    so it can choose to broadcast it.
    """
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
