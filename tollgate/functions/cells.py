"""Cells of single CSV lines, split with regard to quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and what follows it up to the next comma outside double quotes; a backslash escapes the next character in quotes.
CELL = r',((?:[^",]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"?)*+)'


def split_cells(line: Column) -> Column:
    """The cells of a line, without enclosing quotes and the backslashes before quotes and backslashes inside them."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL), F.lit(1))
    return F.transform(cells, lambda cell: F.when(cell.rlike(r'(?s)^".*"$') & (F.length(cell) > 1), F.regexp_replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), r'\\(["\\])', "$1")).otherwise(cell))


def is_blank(line: Column) -> Column:
    """Whether a line has nothing but white space."""
    return ~line.rlike(r"\S")
