"""Reload the rows of landed files whose content changed.

Spark's file stream ignores files that change after they were read, so changes are found by comparing a listing (path,
modification time, size) with a manifest of what was loaded. The target has a fixed number of partitions, its buckets, and
each file's rows lie in the bucket of its path. Buckets with new, changed or vanished files are written anew: rows of other
files are carried over, not read from their files again. The manifest is replaced only after the data write succeeded.

Neither the paths of changed files nor their number reach Spark's driver. It gets only which of ``SLOTS`` hash values their paths
have; all files with other values are left out of the scan before they are opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tollgate.sources.csv import read_csv_text
from tollgate.sources.landing import list_files, qualified_root
from tollgate.tables import write_once

BUCKET = "file_bucket"
SLOTS = 65_536
MANIFEST_SCHEMA = "file_path string, modified_at timestamp_ntz, size bigint"


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def _hash(path: Column, values: int) -> Column:
    return F.pmod(F.xxhash64(path), F.lit(values)).cast("int")


def read_chosen_files(spark: SparkSession, root: str, files: DataFrame, columns: Sequence[str], glob: str) -> DataFrame:
    """The records, as text with their ``file_path``, of those files under ``root`` that ``files`` names."""
    slots = [r.slot for r in files.select(_hash(F.col("file_path"), SLOTS).alias("slot")).distinct().collect()]
    # Paths of a scan are URL-encoded, but for plus signs.
    plain = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.substring(plain, len(qualified_root(spark, root)) + 2, 1 << 30)
    records = read_csv_text(spark, root, columns, recursive=True, glob=glob).select(
        path.alias("file_path"), *columns, _hash(path, SLOTS).alias("slot"))
    chosen = records.where(f"slot IN ({', '.join(map(str, slots)) or 'NULL'})").drop("slot")
    return chosen.join(files.select("file_path"), "file_path", "left_semi")


def reload_changed_files(spark: SparkSession, root: str, columns: Sequence[str], target: str, manifest: str,
                         glob: str = "*.csv", buckets: int = 256) -> DataFrame:
    """Load new and changed files under ``root`` into ``target``; return the target rows.

    Files that are gone or empty (Spark lists no empty files) lose their rows. ``buckets`` must stay the same for a target.

    Output rows carry ``file_path`` (relative to root) and the file's columns as text.
    """
    listing = list_files(spark, root, glob).checkpoint(eager=True)
    loaded = _manifest(spark, manifest).checkpoint(eager=True)
    changed = listing.join(loaded, ["file_path", "modified_at", "size"], "left_anti").select("file_path", F.lit(True).alias("there"))
    gone = loaded.join(listing, "file_path", "left_anti").select("file_path", F.lit(False).alias("there"))
    stale = write_once(changed.unionAll(gone), "stale-files")
    if not stale.isEmpty():
        bucket = _hash(F.col("file_path"), buckets).alias(BUCKET)
        touched = stale.select(bucket).distinct()
        new = read_chosen_files(spark, root, stale.where("there"), columns, glob).select("file_path", *columns, bucket)
        kept = _bucket_rows(spark, target, columns).join(touched, BUCKET, "left_semi").join(stale, "file_path", "left_anti")
        # A row without a path, which readers skip, empties buckets that have no other rows left.
        blank = touched.select(*(F.lit(None).cast("string").alias(c) for c in ("file_path", *columns)), BUCKET)
        rows = new.unionByName(kept).unionByName(blank).hint("rebalance", BUCKET)
        write_once(rows, "reloaded-buckets").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            BUCKET).parquet(target)
        listing.write.mode("overwrite").parquet(manifest)
    return loaded_rows(spark, target, columns)


def _bucket_rows(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    schema = ", ".join([*(f"`{c}` string" for c in ("file_path", *columns)), f"{BUCKET} int"])
    try:
        return spark.read.schema(schema).parquet(target).where("file_path IS NOT NULL")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def loaded_rows(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """Rows loaded into ``target`` so far, with their file paths."""
    return _bucket_rows(spark, target, columns).drop(BUCKET)
