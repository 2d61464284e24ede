"""Mixing sources to target weights.

The words of each source, with its documents in a pseudorandom order, form one long stream that
is cut into blocks of fixed length. How many blocks of a source go to each output shard is drawn
from a multinomial distribution whose total is the source's target. The slots so drawn are mapped
to blocks through a pseudorandom permutation of the source's block numbers, one for each pass over
the source, and joined with the blocks by number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tollgate.llm.common import materialise, words

MIX_SHARE = 1.5
MOST_PASSES = 2
DRAWN = ["size", "source_size", "target", "shard", "slot", "first_word", "taken"]
WEIGHTS = (5, 2, 1)
STEP = 2_147_483_647  # a prime: times any block number, modulo the number of blocks, it permutes them


def source_targets(docs: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """``source``, ``number``, ``source_size`` and ``target`` in words, one row for each source.

    Sources in code-point order, null last, weigh ``weights`` in turn. Together they get ``share``
    times all words, but none more than MOST_PASSES times its own; what is over goes to the others
    by weight. ``docs`` has ``source`` and ``size``.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    numbered = sizes.withColumn("number", F.row_number().over(ordered) - 1)
    weight = F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights)).cast("double")
    most = MOST_PASSES * F.col("source_size")
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "number")
    everything = Window.partitionBy()
    filled = (numbered.withColumns({"weight": weight, "most": most})
              .withColumns({"below": F.sum("most").over(by_limit) - F.col("most"),
                            "left": F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)),
                            "total": F.sum("source_size").over(everything) * share})
              .withColumn("level", (F.col("total") - F.col("below")) / F.col("left"))
              .withColumn("full", F.col("level") * F.col("weight") > F.col("most")))
    common = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return filled.select("source", "number", "source_size",
                         F.when(F.col("full"), F.col("most")).otherwise(common * F.col("weight"))
                         .cast("double").alias("target"))


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE, block_words: int = 1024,
        shard_words: int = 1 << 24, rows_per_bucket: int = 50_000,
        texts: bool = False) -> DataFrame:
    """Draw a mix of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns all columns of ``docs`` and ``size`` (words), ``source_size`` and ``target`` of its source,
    and the piece drawn: ``shard``, ``slot`` (its place in the source's draw), ``first_word`` (from 0) and
    ``taken`` (words); with ``texts``, ``text`` holds only the words of the piece. A document has as many rows as pieces were drawn from it, or one with ``taken`` 0 and
    no shard. The words taken from a source are its target, rounded; no word is taken over MOST_PASSES times.
    Null and blank texts have size 0. The same rows give the same mix. Columns of ``docs`` with one of these names are
    replaced (``mixed_documents`` keeps them).
    """
    drawn = _draw(docs, weights, share, block_words, shard_words, rows_per_bucket, texts)
    kept = [F.col("piece.text") if texts and c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in DRAWN]
    return drawn.select(*kept, *DRAWN)


def _draw(docs: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE, block_words: int = 1024,
          shard_words: int = 1 << 24, rows_per_bucket: int = 50_000, texts: bool = False) -> DataFrame:
    """The pieces of a mix: the columns DRAWN, the input's ``row`` and, with ``texts``, the text of the ``piece``."""
    names = docs.columns
    row = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    sized = docs.select(row, "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                        F.xxhash64("doc_id", "text").alias("draw"))
    buckets = max(1, math.ceil(docs.count() / rows_per_bucket))
    sized = sized.withColumn("bucket", F.pmod("draw", F.lit(buckets)))

    totals = materialise(sized.groupBy("source", "bucket").agg(F.sum("size").alias("size")))
    plan = materialise(_plan(source_targets(totals, weights, share), block_words))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    offsets = totals.select("source", "bucket", before.alias("before"))
    offsets = materialise(offsets.join(plan, offsets.source.eqNullSafe(plan.source)).drop(plan.source)
                          .withColumnRenamed("source", "of"))

    placed = sized.join(offsets, sized.source.eqNullSafe(offsets.of) & (sized.bucket == offsets.bucket)).drop(
        offsets.bucket)
    running = Window.partitionBy("number", "bucket").orderBy("draw", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = placed.withColumn("begin", F.col("before") + F.sum("size").over(running) - F.col("size"))

    def piece(number: Column, block: Column, found: Column) -> Column:
        slot = _slot(block, number)
        start = F.greatest(F.col("begin"), block * block_words)
        room = F.when(slot == F.col("slots") - 1, F.col("last_words")).otherwise(block_words)
        end = F.least(F.col("begin") + F.col("size"), block * block_words + room)
        taken = F.when(slot < F.col("slots"), F.greatest(end - start, F.lit(0))).otherwise(0)
        first = start - F.col("begin")
        own = F.concat_ws(" ", F.slice(found, first.cast("int") + 1, taken.cast("int"))) if texts else F.lit(None)
        whole = F.when(taken == F.col("size"), F.col("row")["text"]).otherwise(own) if texts else own
        return F.struct(slot.alias("slot"), first.alias("first_word"), taken.alias("taken"), whole.alias("text"))

    blocks = F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(begin + size - 1) div {block_words}"))
    passes = F.array(*(F.lit(n).cast("long") for n in range(MOST_PASSES + 1)))
    split = F.array(words(F.col("row")["text"]) if texts else F.lit(None))  # split once, not for each piece
    pieces = F.flatten(F.flatten(F.transform(split, lambda w: F.transform(
        passes, lambda n: F.transform(blocks, lambda b: piece(n, b, w))))))
    drawn = placed.withColumn("piece", F.explode_outer(
        F.when(F.col("size") > 0, F.filter(pieces, lambda p: p["taken"] > 0))))
    drawn = drawn.withColumns({"slot": F.col("piece.slot"), "first_word": F.coalesce("piece.first_word", F.lit(0)),
                               "taken": F.coalesce("piece.taken", F.lit(0))})
    # There is a slot for every block, more than Spark can foresee here, so they must not be broadcast.
    return drawn.join(_shards(plan, block_words, shard_words).hint("merge"), ["number", "slot"], "left").select("row", "piece", *DRAWN)


def _slot(block: Column, number: Column) -> Column:
    """The slot that takes ``block`` in pass ``number`` over its source."""
    shift = F.pmod(F.xxhash64(F.col("number"), number), F.col("blocks"))
    return number * F.col("blocks") + (block % F.col("blocks") * F.lit(STEP) + shift) % F.col("blocks")


def _plan(targets: DataFrame, block_words: int) -> DataFrame:
    """Adds to each source its number of ``blocks`` and ``slots``, and the words that the last slot takes."""
    size, block = F.col("source_size"), F.lit(block_words)
    quota = F.round("target").cast("long")
    plan = targets.where("source_size > 0").withColumns(
        {"blocks": F.ceil(size / block), "passes": F.floor(quota / size), "rest": quota % size})
    plan = plan.withColumn("short", size - (F.col("blocks") - 1) * block)
    short_slot = _slot(F.col("blocks") - 1, F.col("passes")) - F.col("passes") * F.col("blocks")
    plan = plan.withColumn("short_slot", short_slot)
    before_short = F.ceil(F.col("rest") / block)
    after_short = F.greatest(F.col("short_slot") + 1, 1 + F.ceil((F.col("rest") - F.col("short")) / block))
    used = F.when(F.col("short_slot") >= before_short, before_short).otherwise(after_short)
    plan = plan.withColumn("used", F.when(F.col("rest") == 0, 0).otherwise(used))
    earlier = (F.col("used") - 1) * block - F.when(F.col("short_slot") < F.col("used") - 1,
                                                   block - F.col("short")).otherwise(0)
    whole = targets.where("source_size = 0 or source_size is null").select(
        "source", "number", F.coalesce("source_size", F.lit(0)).alias("source_size"), "target",
        F.lit(1).cast("long").alias("blocks"), F.lit(0).cast("long").alias("slots"),
        F.lit(0).cast("long").alias("last_words"))
    return plan.select("source", "number", "source_size", "target", "blocks",
                       (F.col("passes") * F.col("blocks") + F.col("used")).alias("slots"),
                       F.when(F.col("rest") == 0, block).otherwise(F.col("rest") - earlier).cast("long")
                       .alias("last_words")).unionByName(whole)


def _shards(plan: DataFrame, block_words: int, shard_words: int) -> DataFrame:
    """``number``, ``slot`` and ``shard`` of every slot, by multinomial draws that add up to each source's slots."""
    total = plan.agg(F.sum("slots")).first()[0] or 0
    shards = max(1, math.ceil(total * block_words / shard_words))

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, slots in zip(frame.number, frame.slots):
                counts = np.random.default_rng([int(number), shards]).multinomial(slots, np.full(shards, 1 / shards))
                yield pd.DataFrame({"number": number, "shard": np.arange(shards), "first": np.cumsum(counts) - counts,
                                    "count": counts})

    counts = plan.select("number", "slots").repartition("number").mapInPandas(
        draw, "number int, shard long, first long, count long")
    slots = F.sequence(F.col("first"), F.col("first") + F.col("count") - 1)
    return counts.where("count > 0").select("number", "shard", F.explode(slots).alias("slot"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The pieces of a mix as documents: the columns of ``docs``, with ``text`` and ``n_chars`` of the piece.

    A piece's words are joined by single spaces unless the piece is the whole document.
    """
    own = {"text": F.col("piece.text"), "n_chars": F.length("piece.text").cast("long")}
    return _draw(docs, texts=True, **options).where("taken > 0").select(
        *(own.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
