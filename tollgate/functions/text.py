"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capitalize_words(text: Column | str) -> Column:
    """Upper-case the first character of every space-separated word, lower-case the rest.

    Only the space character separates words, and runs of spaces are kept.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.initcap(text)


def collapse_whitespace(text: Column | str) -> Column:
    """Trim and collapse every run of (Unicode) white space to one space."""
    text = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def wrap_pattern(width: int) -> str:
    """Regex that matches, left to right, the lines of a greedy word wrap.

    Applied to text whose words are joined by single spaces: a line is the longest
    run of at most ``width`` characters that starts and ends on a word; a word longer
    than ``width`` is cut into ``width``-character pieces.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    if width == 1:
        return r"(?U)\S"
    return rf"(?U)\S(?:.{{0,{width - 2}}}\S)?(?= |$)|\S{{{width}}}"


def wrapped_lines(text: Column | str, width: int) -> Column:
    """Array of wrapped lines of ``text``."""
    return F.regexp_extract_all(collapse_whitespace(text), F.lit(wrap_pattern(width)), 0)
