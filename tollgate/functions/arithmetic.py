"""Checked integer arithmetic on text input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
LONG_MIN = -(2 ** 63)


def parse_long(text: Column) -> Column:
    """The 64-bit integer written as an optional sign and digits; null otherwise
    (blank padding, decimals, other characters and out-of-range values included)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def floor_divide(a: Column, b: Column) -> Column:
    """Floor of a / b for 64-bit integers; null for a zero divisor or an overflow."""
    truncated = F.call_function("div", a, b)
    adjust = F.when(((a % b) != 0) & ((a < 0) != (b < 0)), F.lit(1)).otherwise(F.lit(0))
    valid = (b != 0) & ~((a == F.lit(LONG_MIN)) & (b == -1))
    return F.when(valid, truncated - adjust)


def floored_mean(column: str) -> Column:
    """Floor of the exact mean of an integer column's non-null values; null if there are none."""
    total, count = F.sum(F.col(column).cast("decimal(38,0)")), F.count(column).cast("decimal(20,0)")
    down = F.when((total < 0) & (total % count != 0), F.lit(1)).otherwise(F.lit(0))
    return F.when(F.count(column) > 0, F.call_function("div", total, count) - down)


def rounded_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """Mean total / count of integers, rounded half away from zero without binary error.

    Works on the exact rational: floor((2 * |total| * 10^d + count) / (2 * count)),
    with the sign of total, scaled back by 10^d. Null when count is 0.
    """
    scale = 10 ** digits
    magnitude = F.abs(total).cast("decimal(38,0)") * F.lit(2 * scale) + count
    steps = F.call_function("div", magnitude, count * 2)
    return F.when(count > 0, F.signum(total) * steps / F.lit(float(scale)))
