"""Jobs over the lines of landed files: checking files before a load, and customers as they were on any date.

``lines`` has one row for each line of a file: ``file_path``, ``line_number`` (from 1), ``line`` and ``modified_at``. Files of any
size are read side by side, and the order of the rows does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.cells import is_blank, split_cells
from tollgate.plans.landing_zone import TARGETS, dated_files
from tollgate.sources.landing import file_name, route_target

CUSTOMER = TARGETS["CUST_MSTR"]
ORDER = TARGETS["H_ECOM_Orders"]
DETAILS = [c for c in CUSTOMER.columns if c != "CustomerID"]


def validate_landing_files(lines: DataFrame) -> DataFrame:
    """One row for each file that has a target: ``file_path``, ``target``, ``row_count`` and ``problem``.

    ``row_count`` counts the lines after the first that are not blank. ``problem`` is the first that applies, else null: ``date``
    (the name has no real date), ``header`` (the first line does not name the target's columns in their order) or ``width``
    (a line has another number of cells than the header). Nothing is loaded, so no target changes.
    """
    routed = lines.select("file_path", route_target(file_name("file_path")).alias("target"), "line_number",
                          is_blank(F.col("line")).alias("blank"), split_cells(F.col("line")).alias("cells")).where("target IS NOT NULL")
    data = (F.col("line_number") > 1) & ~F.col("blank")
    width = F.when(data, F.size("cells"))
    files = routed.groupBy("file_path", "target").agg(
        F.count_if(data).alias("row_count"), F.max(F.when(F.col("line_number") == 1, F.col("cells"))).alias("header"),
        F.min(width).alias("narrowest"), F.max(width).alias("widest"))
    checked = None
    for target, layout in TARGETS.items():
        named = F.col("header").eqNullSafe(F.array(*map(F.lit, layout.columns)))
        uneven = (F.col("narrowest") != F.size("header")) | (F.col("widest") != F.size("header"))
        own = dated_files(files.where(F.col("target") == target), layout).select(
            "file_path", "target", "row_count", F.when(F.col("reason").isNotNull(), "date").when(~named, "header")
            .when(uneven, "width").alias("problem"))
        checked = own if checked is None else checked.unionByName(own)
    return checked


def _records(lines: DataFrame, target: str) -> DataFrame:
    """The data lines of all valid files of a target, by column as written (empty is null), with date, file and line."""
    layout = TARGETS[target]
    own = lines.where((route_target(file_name("file_path")) == target) & (F.col("line_number") > 1) & ~is_blank(F.col("line")))
    dated = dated_files(own, layout).where("reason IS NULL").withColumn("cells", split_cells(F.col("line")))
    cells = [F.nullif(F.get("cells", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(layout.columns)]
    return dated.select(*cells, F.date_format("file_date", "yyyy-MM-dd").alias("FileDate"), "modified_at", "file_path", "line_number")


def _customers_by_date(lines: DataFrame) -> DataFrame:
    """Each customer's record in the files of each date: ``CustomerID``, ``FileDate`` and the ``details``.

    Of several the one in the latest modified file counts, then in the greatest path, then the last line.
    """
    latest = F.struct("modified_at", "file_path", "line_number")
    return _records(lines, "CUST_MSTR").where("CustomerID IS NOT NULL").groupBy("CustomerID", "FileDate").agg(
        F.max_by(F.struct(*DETAILS), latest).alias("details"))


def customer_history(lines: DataFrame) -> DataFrame:
    """The versions of each customer's master record, with the dates between which each held.

    A version begins (``valid_from``) with the first file in which any detail differs from the customer's record before, and
    ends (``valid_to``, null for the latest) where the next begins. Files without the customer end nothing.
    """
    by_date = Window.partitionBy("CustomerID").orderBy("FileDate")
    before = F.lag("details").over(by_date)
    versions = _customers_by_date(lines).select("*", before.alias("before")).where(~F.col("details").eqNullSafe(F.col("before")))
    return versions.select("CustomerID", "details.*", F.col("FileDate").alias("valid_from"),
                           F.lead("FileDate").over(by_date).alias("valid_to"))


def orders_with_customer_as_of(lines: DataFrame) -> DataFrame:
    """Each landed online order with its customer's record from the latest file not after the order's date.

    The customer's ``Status`` becomes ``CustomerStatus``. Without such a record, or a real order time, its columns are null.

    The record is looked up once for each customer and date, so a customer with very many orders is no burden.
    """
    time = F.when(F.col("OrderDate").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.col("OrderDate").try_cast("timestamp_ntz"))
    orders = _records(lines, "H_ECOM_Orders").select(*ORDER.columns, F.date_format(time, "yyyy-MM-dd").alias("day"))
    asked = orders.where("CustomerID IS NOT NULL AND day IS NOT NULL").select("CustomerID", "day").distinct()

    records = _customers_by_date(lines).select("CustomerID", F.col("FileDate").alias("day"), F.struct("details.*", "FileDate").alias("record"))
    both = records.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("CustomerID").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.select("CustomerID", "day", "asked", F.last("record", ignorenulls=True).over(so_far).alias("record")).where("asked")

    columns = [F.col(f"record.{c}").alias("CustomerStatus" if c == "Status" else c) for c in (*DETAILS, "FileDate")]
    return orders.join(known.drop("asked"), ["CustomerID", "day"], "left").select(*ORDER.columns, *columns)
