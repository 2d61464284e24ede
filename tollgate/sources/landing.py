"""Landing-zone files: listing, routing by file name and dates carried in names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Route:
    """A file-name rule: names starting with (or equal to) ``text`` go to ``target``."""

    text: str
    target: str
    exact: bool = False

    def matches(self, name: Column) -> Column:
        return name == F.lit(self.text) if self.exact else name.startswith(F.lit(self.text))


# Routing rules, case-sensitive, first match wins.
ROUTES = (
    Route("CUST_MSTR_", "CUST_MSTR"),
    Route("master_child_export-", "master_child"),
    Route("H_ECOM_ORDER.csv", "H_ECOM_Orders", exact=True),
)


def qualified_root(spark: SparkSession, root: str) -> str:
    """The fully qualified URI of ``root`` as Spark's file sources report paths."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` with its path relative to root, modification time and size.

    Uses the binary-file source without its content column, so no file is opened.
    ``modified_at`` is the modification instant as UTC wall-clock time, whatever the
    session time zone, so "latest" comparisons follow the instants.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    prefix = qualified_root(spark, root) + "/"
    files = reader.load(root).select("path", "modificationTime", "length")
    return files.select(
        F.expr(f"substring(path, {len(prefix) + 1})").alias("file_path"),
        utc_wall_clock(F.col("modificationTime")).alias("modified_at"),
        F.col("length").alias("size"))


def utc_wall_clock(instant: Column) -> Column:
    """A zoned timestamp as the zone-less UTC wall-clock time, independent of the session zone."""
    seconds = F.unix_micros(instant) / 1_000_000
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*)$", 1)


def route_target(name: Column, routes=ROUTES) -> Column:
    """The target of a file name by the first rule that matches; null if none does."""
    return F.coalesce(*(F.when(route.matches(name), F.lit(route.target)) for route in routes))


def route_files(files: DataFrame, path_col: str = "file_path", routes=ROUTES) -> DataFrame:
    """(file_path, target) for every file whose name matches a rule; others are dropped."""
    target = route_target(file_name(path_col), routes)
    return files.select(F.col(path_col).alias("file_path"), target.alias("target")).where(F.col("target").isNotNull())


def name_date_text(path: Column | str, separator: str) -> Column:
    """The part of the file name after its last ``separator``, with '.csv' removed."""
    return F.regexp_replace(F.substring_index(file_name(path), separator, -1), r"\.csv", "")


def parse_name_date(text: Column) -> Column:
    """The yyyyMMdd text as a date, or null when it is not a real calendar date."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
