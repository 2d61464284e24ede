"""Landing-zone job: route files by name, date them, and load each target's latest file.

Every target is replaced by exactly one winning file. The winner is read and staged
(checkpointed to the shared checkpoint folder) before its target is truncated, and its
header must name the target's columns, so a file that fails to read or has another
layout never empties a table.
"""

from __future__ import annotations

import csv
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.session import checkpoint_root
from tollgate.sources.csv import literal_path, read_csv_text
from tollgate.sources.landing import (
    ROUTES,
    file_name,
    list_files,
    name_date_text,
    parse_name_date,
    route_files,
    route_target,
)
from tollgate.sources.tables import truncate_and_load


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TargetLayout:
    """Columns of a target's files, and where its file names carry a yyyyMMdd date."""

    columns: tuple[str, ...]
    date_separator: str | None = None
    keep_date_key: bool = False


# File layouts of the three landing targets (the CSV headers of their files).
TARGETS = {
    "CUST_MSTR": TargetLayout(("CustomerID", "CustomerName", "Email", "Phone", "City", "Country", "Status"), "_"),
    "master_child": TargetLayout(("MasterID", "ChildID", "ChildName", "Quantity", "UnitPrice"), "-", True),
    "H_ECOM_Orders": TargetLayout(("OrderID", "CustomerID", "OrderDate", "ShipDate", "Status", "Amount",
                                   "Currency")),
}


def dated_files(files: DataFrame, layout: TargetLayout) -> DataFrame:
    """Files with their name date; ``file_date`` is null and ``reason`` set when it is invalid."""
    if layout.date_separator is None:
        return files.withColumn("date_key", F.lit(None).cast("string")).withColumn(
            "file_date", F.lit(None).cast("date")).withColumn("reason", F.lit(None).cast("string"))
    text = name_date_text("file_path", layout.date_separator)
    return (files.withColumn("date_key", text)
            .withColumn("file_date", parse_name_date(text))
            .withColumn("reason", F.when(F.col("file_date").isNull(), F.lit("invalid_file_date"))))


def with_name_date(rows: DataFrame, layout: TargetLayout) -> DataFrame:
    """Rows read from landed files plus FileDate (and DateKey) from the name of each one's file."""
    if layout.date_separator is None:
        return rows
    key = name_date_text(F.col("_metadata.file_name"), layout.date_separator)
    dated = rows.select("*", F.date_format(parse_name_date(key), "yyyy-MM-dd").alias("FileDate"), key.alias("DateKey"))
    return dated if layout.keep_date_key else dated.drop("DateKey")


def read_landed(spark: SparkSession, root: str, path: str, layout: TargetLayout) -> DataFrame:
    """Rows of one file, text as written, with the date from its name."""
    full = literal_path(f"{root.rstrip('/')}/{path}")
    return with_name_date(read_csv_text(spark, full, layout.columns, recursive=False, glob=None), layout)


def has_layout(spark: SparkSession, root: str, path: str, layout: TargetLayout) -> bool:
    """Whether the file's first line names the layout's columns, in their order."""
    first = spark.read.text(literal_path(f"{root.rstrip('/')}/{path}")).first()
    header = next(csv.reader([first[0].removeprefix("\ufeff")]), []) if first else []
    return tuple(name.strip() for name in header) == layout.columns


def landed_schema(layout: TargetLayout) -> str:
    """DDL-style schema of a target's rows: its columns plus the name-date columns."""
    extra = []
    if layout.date_separator is not None:
        extra.append("FileDate")
        if layout.keep_date_key:
            extra.append("DateKey")
    return ", ".join(f"{c} string" for c in (*layout.columns, *extra))


def load_dated_target(spark: SparkSession, root: str, target: str) -> tuple[DataFrame, DataFrame]:
    """All valid files routed to ``target``: (rows, rejected files with path and reason).

    The rows come from one read of the tree that skips other files by name, so no list of files is gathered.
    """
    layout = TARGETS[target]
    routed = route_files(list_files(spark, root)).where(F.col("target") == target)
    rejects = dated_files(routed, layout).where(F.col("reason").isNotNull()).select("file_path", "reason")
    names = next(route.text + "*" * (not route.exact) for route in ROUTES if route.target == target)
    rows = read_csv_text(spark, root, layout.columns, recursive=True, glob=names)
    name = F.col("_metadata.file_name")
    valid = route_target(name) == target
    if layout.date_separator is not None:
        valid &= parse_name_date(name_date_text(name, layout.date_separator)).isNotNull()
    return with_name_date(rows.where(valid), layout), rejects


def winning_files(files: DataFrame) -> DataFrame:
    """Per target, the one file to load: valid name date first (latest), then latest
    modification time, then greatest path."""
    routed = route_files(files).join(files, "file_path")
    candidates = None
    for target, layout in TARGETS.items():
        part = dated_files(routed.where(F.col("target") == target), layout).where(F.col("reason").isNull())
        candidates = part if candidates is None else candidates.unionByName(part)
    rank = F.struct(F.col("file_date"), F.col("modified_at"), F.col("file_path"))
    return candidates.groupBy("target").agg(F.max_by("file_path", rank).alias("file_path"))


def load_landing_zone(spark: SparkSession, root: str, namespace: str) -> DataFrame:
    """Route, date-check and truncate-and-load each target table in ``namespace``.

    Returns one status row per target: target, file_path, row_count. Target tables must
    exist; each keeps its definition. If the winning file has another header than the
    target's files, the target keeps its rows and row_count is null.
    """
    checkpoint_root(spark)
    files = list_files(spark, root)
    status = []
    for win in winning_files(files).orderBy("target").collect():
        if not has_layout(spark, root, win.file_path, TARGETS[win.target]):
            log.warning("%s was not loaded: %s has another header", win.target, win.file_path)
            status.append((win.target, win.file_path, None))
            continue
        rows = read_landed(spark, root, win.file_path, TARGETS[win.target])
        staged = rows.checkpoint(eager=True)
        count = staged.count()
        truncate_and_load(staged, f"{namespace}.`{win.target}`")
        status.append((win.target, win.file_path, count))
    return spark.createDataFrame(status, "target string, file_path string, row_count bigint")


def latest_file(files: DataFrame, name: str) -> DataFrame:
    """The file named exactly ``name`` with the latest modification time (ties: greatest path)."""
    same = files.where(file_name("file_path") == F.lit(name))
    return same.agg(F.max_by("file_path", F.struct("modified_at", "file_path")).alias("file_path"))


def reload_table_from_latest(spark: SparkSession, root: str, file: str, table_name: str,
                             target: str = "H_ECOM_Orders") -> DataFrame:
    """Truncate-and-load ``table_name`` with the latest file named ``file`` under ``root``."""
    checkpoint_root(spark)
    chosen = latest_file(list_files(spark, root), file).collect()[0].file_path
    if chosen is None:
        raise FileNotFoundError(f"no file named {file} under {root}")
    if not has_layout(spark, root, chosen, TARGETS[target]):
        raise ValueError(f"{chosen} doesn't have the columns of {target}")
    staged = read_landed(spark, root, chosen, TARGETS[target]).checkpoint(eager=True)
    return truncate_and_load(staged, table_name)
