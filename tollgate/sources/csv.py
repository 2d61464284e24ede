"""CSV readers.

All readers use Spark's CSV source in PERMISSIVE mode: a cell that does not parse as
its declared type becomes null and the rest of the row is kept; cells past the
schema are dropped and missing trailing cells are null; blank lines are skipped;
each file's first line is its header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 17 columns of a trip CSV file, in file order, with their declared types.
TRIP_SCHEMA = StructType([
    StructField("VendorID", IntegerType()),
    StructField("tpep_pickup_datetime", TimestampNTZType()),
    StructField("tpep_dropoff_datetime", TimestampNTZType()),
    StructField("passenger_count", IntegerType()),
    StructField("trip_distance", DoubleType()),
    StructField("RatecodeID", IntegerType()),
    StructField("store_and_fwd_flag", StringType()),
    StructField("PULocationID", IntegerType()),
    StructField("DOLocationID", IntegerType()),
    StructField("payment_type", IntegerType()),
    StructField("fare_amount", DoubleType()),
    StructField("extra", DoubleType()),
    StructField("mta_tax", DoubleType()),
    StructField("tip_amount", DoubleType()),
    StructField("tolls_amount", DoubleType()),
    StructField("improvement_surcharge", DoubleType()),
    StructField("total_amount", DoubleType()),
])

TRIP_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


GLOB_CHARACTERS = "[]{}*?\\"


def literal_path(path: str) -> str:
    """Escape glob characters so Spark reads a file whose name contains them as is."""
    return "".join("\\" + ch if ch in GLOB_CHARACTERS else ch for ch in path)


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def csv_reader(spark: SparkSession, recursive: bool = False, glob: str | None = None):
    """A headered, comma-separated, double-quoted reader with backslash escapes."""
    reader = (spark.read.option("header", True).option("sep", ",").option("quote", '"')
              .option("escape", "\\").option("mode", "PERMISSIVE"))
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader


def read_trip_csv(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True,
                  glob: str | None = "*.csv", timestamp_format: str = TRIP_TIMESTAMP_FORMAT) -> DataFrame:
    """Trip CSV files under ``paths`` with the declared 17-column schema."""
    return (csv_reader(spark, recursive, glob).schema(TRIP_SCHEMA)
            .option("timestampNTZFormat", timestamp_format)
            .csv(_paths(paths)))


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True,
                      glob: str | None = "*.csv") -> DataFrame:
    """CSV files with column types inferred from the values (one extra pass over the data)."""
    return (csv_reader(spark, recursive, glob).option("inferSchema", True)
            .option("timestampNTZFormat", TRIP_TIMESTAMP_FORMAT)
            .option("preferDate", False).csv(_paths(paths)))


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                  recursive: bool = True, glob: str | None = "*.csv") -> DataFrame:
    """CSV files read with every column as text, exactly as written (empty is null)."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return csv_reader(spark, recursive, glob).schema(schema).csv(_paths(paths))


def read_csv_tree(spark: SparkSession, root: str, columns: Sequence[str], glob: str = "*.csv") -> DataFrame:
    """Every file matching ``glob`` at any depth under ``root``, as text columns."""
    return read_csv_text(spark, root, columns, recursive=True, glob=glob)
