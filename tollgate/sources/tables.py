"""Catalog tables: external Parquet tables, descriptions, previews and truncating loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_external_table(df: DataFrame, table_name: str, path: str, partition_by=None) -> DataFrame:
    """Replace a catalog table whose Parquet files live at ``path``; return it read back."""
    writer = df.write.format("parquet").mode("overwrite").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table_name)
    return df.sparkSession.table(table_name)


def describe_columns(spark: SparkSession, table_name: str) -> DataFrame:
    """One row per column in table order: col_name, data_type (``DESCRIBE TABLE``).

    Only the column section is kept; partition and detail sections start with '#'.
    """
    columns = []
    for row in spark.sql(f"DESCRIBE TABLE {table_name}").collect():
        if not row.col_name or row.col_name.startswith("#"):
            break
        columns.append((row.col_name, row.data_type))
    return spark.createDataFrame(columns, "col_name string, data_type string")


def storage_details(spark: SparkSession, table_name: str) -> DataFrame:
    """The table's storage location and format, from ``DESCRIBE TABLE EXTENDED``."""
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}")
    return info.where(F.col("col_name").isin("Location", "Provider", "Type")).select(
        F.col("col_name").alias("property"), F.col("data_type").alias("value"))


def preview_rows(table: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows (fewer if the table is smaller)."""
    return table.limit(n)


def truncate_and_load(df: DataFrame, table_name: str) -> DataFrame:
    """Replace every row of an existing table, keeping its definition; return it read back.

    Rows are matched to the table's columns by name, in the table's order.
    """
    spark = df.sparkSession
    target_columns = spark.table(table_name).columns
    df.select(*target_columns).write.insertInto(table_name, overwrite=True)
    return spark.table(table_name)
