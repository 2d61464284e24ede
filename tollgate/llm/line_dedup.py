"""Removal of line runs that repeat across a corpus.

The lines of all documents form one sequence, and its suffixes are ranked by prefix doubling: ranks
by the first line come from sorting the lines, ranks by the first 2k lines from sorting pairs of
ranks by k lines. Suffixes that no other suffix matches drop out after each step, so the work shrinks
quickly. An interval of equally ranked suffixes shares a run of lines; all its members but the first
in the corpus are later copies, and their lines are deleted.

Everything here is DataFrame work; the texts themselves are read once and joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tollgate.llm.common import SPACE, materialise, words

PLACE = ["doc", "line"]


def repeated_lines(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``doc`` (key from ``document_key``) and ``line`` (from 0) of every line that a later copy holds.

    A line is one if it lies in a run of consecutive lines that together have ``min_words`` words or more,
    and the same run also stands earlier: in a document with a smaller doc_id (null is last), or higher up
    in the same one. Blank lines are skipped over, and space around a line doesn't count. Rows that repeat
    both doc_id and text are one document here and are treated alike.
    """
    lines = materialise(_lines(docs))
    shared = lines.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1")
    ranks = _rank(shared, ["h1", "h2"])
    active = lines.join(ranks, ["h1", "h2"]).groupBy(*PLACE).agg(
        *(F.first(c).alias(c) for c in ("doc_id", "original", "words", "rank")))
    active = materialise(active)
    runs = materialise(_least_runs(active, min_words))
    longest = runs.agg(F.max("length")).first()[0]
    if longest is None:
        return runs.select("doc", F.col("line").cast("int").alias("line")).limit(0)

    levels = active.select(*PLACE, "rank", F.lit(0).alias("level"))
    current, size = levels, 1
    while size * 2 <= longest:
        current = materialise(_double(current, size))
        size *= 2
        levels = levels.unionAll(current)

    # A run of any length is named by the ranks of the two overlapping powers of two that cover it.
    level = F.floor(F.log2("length")).cast("int")
    runs = runs.withColumn("level", level).withColumn("tail", F.expr("line + length - shiftleft(1L, level)"))
    head = levels.select(*PLACE, "level", F.col("rank").alias("head_rank"))
    tail = levels.select("doc", F.col("line").alias("tail"), "level", F.col("rank").alias("tail_rank"))
    named = runs.join(head, [*PLACE, "level"]).join(tail, ["doc", "tail", "level"])
    interval = ["length", "head_rank", "tail_rank"]
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "doc", "line").alias("place")
    named = materialise(named.select(*interval, place))
    first = named.groupBy(*interval).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = named.join(first.drop("n"), interval).where("place > first")
    covered = later.select("place.doc", F.explode(F.expr("sequence(place.line, place.line + length - 1)")).alias("line"))
    return covered.distinct().join(active, PLACE).select("doc", F.col("original").alias("line"))


def document_key(doc_id: Column, text: Column) -> Column:
    """One number for a document; rows that repeat id and text share it."""
    return F.xxhash64(doc_id, text)


def _lines(docs: DataFrame) -> DataFrame:
    """The lines that are not blank: ``doc``, ``doc_id``, ``line`` (number among them), ``original`` (number
    among all lines), ``words`` and two hashes of the text."""
    split = F.transform(F.split("text", "\n"), lambda text, at: F.struct(
        at.alias("original"), F.btrim(text, F.lit(SPACE)).alias("text")))
    lines = docs.select(document_key(F.col("doc_id"), F.col("text")).alias("doc"), "doc_id",
                        F.posexplode(F.filter(split, lambda x: x["text"] != "")).alias("line", "found"))
    text = F.col("found.text")
    return lines.select("doc", "doc_id", F.col("line").cast("long").alias("line"), "found.original",
                        F.size(words(text)).cast("long").alias("words"), F.xxhash64(text).alias("h1"),
                        F.xxhash64(F.lit(1), text).alias("h2"))


def _rank(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Numbers distinct keys in their sort order (with gaps), over range partitions rather than in one task."""
    return materialise(groups.select(*keys).orderBy(*keys).withColumn("rank", F.monotonically_increasing_id()))


def _double(ranked: DataFrame, size: int) -> DataFrame:
    """Ranks by 2 * ``size`` lines from ranks by ``size`` lines, for the suffixes that still have a match."""
    after = ranked.select("doc", (F.col("line") - size).alias("line"), F.col("rank").alias("next"))
    pairs = materialise(ranked.join(after, PLACE).select(*PLACE, "level", F.col("rank").alias("own"), "next"))
    shared = pairs.groupBy("own", "next").agg(F.count("*").alias("n")).where("n > 1")
    return pairs.join(_rank(shared, ["own", "next"]), ["own", "next"]).select(
        *PLACE, "rank", (F.col("level") + 1).alias("level"))


def _least_runs(active: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words from each line onwards, and up to each line.

    Together these cover every longer run, so only they need to be looked up. Runs lie within
    stretches of consecutive lines that all have copies. Returns doc, doc_id, line and length.
    """
    in_doc = Window.partitionBy("doc").orderBy("line")
    stretch = active.withColumn("stretch", F.col("line") - F.row_number().over(in_doc))
    so_far = Window.partitionBy("doc", "stretch").orderBy("line")
    lines = stretch.withColumn("end", F.sum("words").over(so_far)).withColumn("begin", F.col("end") - F.col("words"))
    # Looks up, for each line, the first line that ends min_words later and the last that began min_words earlier.
    marks = F.array(F.struct(F.col("end").alias("at"), F.lit(1).alias("kind")),
                    F.struct((F.col("begin") + min_words).alias("at"), F.lit(0).alias("kind")),
                    F.struct(F.col("begin").alias("at"), F.lit(2).alias("kind")),
                    F.struct((F.col("end") - min_words).alias("at"), F.lit(3).alias("kind")))
    marked = lines.select("doc", "doc_id", "stretch", "line", F.explode(marks).alias("mark")).select("*", "mark.*")
    whole = Window.partitionBy("doc", "stretch")
    onwards = whole.orderBy(F.desc("at"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    back = whole.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = marked.withColumns({"last": F.min(F.when(F.col("kind") == 1, F.col("line"))).over(onwards),
                                "first": F.max(F.when(F.col("kind") == 2, F.col("line"))).over(back)})
    forward = found.where("kind = 0 and last is not null").select(
        "doc", "doc_id", "line", (F.col("last") - F.col("line") + 1).alias("length"))
    backward = found.where("kind = 3 and first is not null").select(
        "doc", "doc_id", F.col("first").alias("line"), (F.col("line") - F.col("first") + 1).alias("length"))
    return forward.unionAll(backward).distinct()


def remove_repeated_lines(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) without the lines that are later copies.

    ``removed_lines`` lists the numbers (from 0) of the lines taken out; it is empty where the text is unchanged.
    A document whose every line was a later copy keeps its row, with the text empty. Null texts stay null.
    """
    gone = repeated_lines(docs, min_words).groupBy("doc").agg(F.sort_array(F.collect_list("line")).alias("gone"))
    key = document_key(F.col("doc_id"), F.col("text"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    joined = docs.select(row, key.alias("doc")).join(gone, "doc", "left")
    numbered = F.transform(F.split("row.text", "\n"), lambda text, at: F.struct(at.alias("at"), text.alias("text")))
    kept = F.filter(numbered, lambda x: ~F.array_contains("gone", x["at"]))
    text = F.when(F.col("gone").isNull(), F.col("row")["text"]).otherwise(
        F.array_join(F.transform(kept, lambda x: x["text"]), "\n"))
    return joined.select(*(text.alias("text") if c == "text" else F.col("row")[c].alias(c)
                           for c in docs.columns if c != "removed_lines"),
                         F.coalesce("gone", F.array().cast("array<int>")).alias("removed_lines"))
