"""Text cleaning and layout operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.arithmetic import floor_divide, parse_long
from tollgate.functions.text import capitalize_words, wrapped_lines


def capitalize_names(rows: DataFrame, key: str = "hacker_id", column: str = "name",
                     output: str = "capitalized") -> DataFrame:
    """Add the capitalised form of a name column (space-separated words)."""
    return rows.select(key, column, capitalize_words(column).alias(output))


def wrap_documents(docs: DataFrame, width: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per wrapped line: (key, line_no, line); empty or null text gives no row.

    Each document is wrapped inside its own row, so work spreads with the documents.
    """
    lines = docs.select(key, F.posexplode(wrapped_lines(text, width)).alias("pos", "line"))
    return lines.select(key, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def checked_division(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Floor-divide two text columns, adding ``quotient`` and a ``reason`` for rejects.

    reason is 'parse_error' when either text is not a 64-bit integer (this wins),
    'zero_divisor' when the divisor is 0, else null; quotient is null for rejects.
    Rows whose reason is not null are the rejected rows.
    """
    x, y = parse_long(F.col(a)), parse_long(F.col(b))
    reason = (F.when(x.isNull() | y.isNull(), F.lit("parse_error"))
              .when(y == 0, F.lit("zero_divisor")))
    return pairs.withColumn("quotient", F.when(reason.isNull(), floor_divide(x, y)).cast("bigint")) \
                .withColumn("reason", reason)
