"""Ordered numbering and running sums that stay parallel when one group is huge.

A window partitioned only by the group key sends a whole group to one task, which
fails when one key holds a large share of the rows. These helpers cut every group
into consecutive slices by a caller-supplied ``bucket`` column that never decreases
along the order (for example the minute of a timestamp, or an id divided by a
width). Each slice is handled by its own window task; a small per-slice total table
gives every slice the running offset of the slices before it.

The per-slice totals need no sort: Spark computes them as a partial aggregation
inside every map task, so only one row per slice and task is shuffled for them.
Slice ids are arithmetic on the order value, and floating-point division keeps
them non-decreasing, which is all the slicing needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

_GROUP = "__grp"
_BUCKET = "__bkt"
# Rows whose bucket is null (a null order value) form the first slice, matching
# Spark's ascending order, which puts nulls first.
_NULL_BUCKET = -(2 ** 63)


def _with_slices(df: DataFrame, group_cols: Sequence[str], bucket: Column) -> DataFrame:
    group = F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.lit(0)
    return df.withColumn(_GROUP, group).withColumn(
        _BUCKET, F.coalesce(bucket.cast("bigint"), F.lit(_NULL_BUCKET)))


def running_sum(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                bucket: Column, value: Column, output: str) -> DataFrame:
    """Inclusive running sum of ``value`` within each group, in ``order_cols`` order.

    Null groups are groups of their own. ``order_cols`` must order rows within a
    bucket; ties are numbered in an arbitrary order.
    """
    sliced = _with_slices(df, group_cols, bucket).withColumn("__val", value)
    local_window = (Window.partitionBy(_GROUP, _BUCKET).orderBy(*order_cols)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.withColumn("__local", F.sum("__val").over(local_window))
    totals = local.groupBy(_GROUP, _BUCKET).agg(F.sum("__val").alias("__size"))
    earlier = (Window.partitionBy(_GROUP).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(_GROUP, _BUCKET,
                            F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    joined = local.join(offsets, [_GROUP, _BUCKET], "inner")
    return joined.withColumn(output, F.col("__local") + F.col("__before")).drop(
        _GROUP, _BUCKET, "__val", "__local", "__before")


def number_rows(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                bucket: Column, output: str = "row_no") -> DataFrame:
    """1-based position of each row within its group (no gaps), as bigint."""
    return running_sum(df, group_cols, order_cols, bucket, F.lit(1).cast("bigint"), output)


def time_slice(df: DataFrame, ts: str, seconds: int = 60) -> Column:
    """Bucket for timestamp orders: whole ``seconds``-long intervals since the epoch.

    Timestamps without a time zone are sliced by wall-clock arithmetic, which never
    consults the session time zone (a daylight-saving gap could otherwise map a later
    wall time to an earlier instant); zoned timestamps are sliced by their instant.
    """
    col = F.col(ts)
    if isinstance(df.schema[ts].dataType, TimestampNTZType):
        wall = (F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
                + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col))
        return F.floor(wall / seconds)
    return F.floor(F.unix_micros(col.cast("timestamp")) / (seconds * 1_000_000))


def id_slice(col: str, width: int = 100_000) -> Column:
    """Bucket for integer orders: consecutive ranges of ``width`` ids."""
    return F.floor(F.col(col) / width)


def number_runs(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                bucket: Column, value: str, output: str) -> DataFrame:
    """Number maximal runs of equal ``value`` (nulls equal each other) within each group.

    One shuffle by slice: a window per slice counts value changes inside the slice;
    a small per-slice summary (first and last value, changes, rows) gives each slice
    the runs that started before it and whether its first row continues the previous
    slice's last run.
    """
    sliced = _with_slices(df, group_cols, bucket)
    w = Window.partitionBy(_GROUP, _BUCKET).orderBy(*order_cols)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = (F.row_number().over(w) > 1) & ~F.col(value).eqNullSafe(F.lag(value).over(w))
    local = (sliced.withColumn("__pos", F.row_number().over(w))
             .withColumn("__changes", F.sum(changed.cast("bigint")).over(running)))
    summary = local.groupBy(_GROUP, _BUCKET).agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.col("__pos")).alias("__last"),
        F.min_by(F.struct(F.col(value).alias("v")), F.col("__pos")).alias("__first"),
        F.max("__changes").alias("__inside"))
    by_bucket = Window.partitionBy(_GROUP).orderBy(_BUCKET)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("__prev_last", F.lag("__last").over(by_bucket)).withColumn(
        "__opens", (F.col("__prev_last").isNull() | ~F.col("__first.v").eqNullSafe(F.col("__prev_last.v")))
        .cast("bigint"))
    offsets = carried.select(
        _GROUP, _BUCKET, "__opens",
        F.coalesce(F.sum(F.col("__opens") + F.col("__inside")).over(earlier), F.lit(0)).alias("__before"))
    joined = local.join(offsets, [_GROUP, _BUCKET], "inner")
    return joined.withColumn(output, F.col("__before") + F.col("__opens") + F.col("__changes")).drop(
        _GROUP, _BUCKET, "__pos", "__changes", "__opens", "__before")
