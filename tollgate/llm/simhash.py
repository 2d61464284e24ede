"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

A fingerprint has 64 bits: a bit is set if more than half of the hashes of the text's
word shingles set it. Two fingerprints that differ in at most four bits differ in at most
one bit in one of three parts of the fingerprint. In each part, the codewords of the parity
code, the values with an even number of set bits, are the anchors: every value lies within
one bit of an anchor (the covering radius). If two values differ by one bit, one of them is
an anchor and the other lies one bit from it, so each fingerprint is sent to every anchor
within that distance and compared only with those it meets there. No pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from tollgate.llm.common import connected_components, materialise

PARTS = ((0, 21), (21, 21), (42, 22))
MAX_DISTANCE = 4
ROWS_AT_ONCE = 1 << 18
SMALL_ANCHOR = 256
BLOCK_PRINTS = 1 << 15


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``bits`` (the fingerprint as a long) of every row.

    Letters A-Z count as a-z. A text with fewer words than a shingle has one shingle, the
    whole text; null, empty and blank texts have fingerprint zero.
    """

    @F.pandas_udf(LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: simhash(text, shingle_words)).astype("int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint(F.coalesce("text", F.lit(""))).alias("bits"))


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number."""
    found = text.encode("utf-8", "replace").lower().split()  # of bytes, so only ASCII letters and spaces count
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(shingle_words))) if len(found) > shingle_words else [found]
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(42))
    counts, total = np.zeros(64, dtype=np.int64), 0
    while len(part := np.fromiter(islice(hashes, 1 << 16), dtype="<u8")):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def syndrome(value: int) -> int:
    """0 if ``value`` is a codeword, or 1."""
    return value.bit_count() % 2


def anchor_masks(width: int) -> list[list[int]]:
    """By syndrome: what to flip in a value of ``width`` bits to reach each anchor within one bit."""
    masks: list[list[int]] = [[], []]
    for flip in [0, *(1 << i for i in range(width))]:
        masks[syndrome(flip)].append(flip)
    return masks


def _anchors(bits: Column) -> Column:
    """All (part, anchor) numbers to which a fingerprint is sent."""
    found = []
    for number, (offset, width) in enumerate(PARTS):
        value = F.shiftrightunsigned(bits, offset).bitwiseAND(F.lit((1 << width) - 1))
        table = F.array(*(F.array(*(F.lit(m + (number << 32)) for m in row)) for row in anchor_masks(width)))
        found.append(_flipped(value, F.get(table, F.bit_count(value) % 2)))
    return F.concat(*found)


def _flipped(value: Column, masks: Column) -> Column:
    return F.transform(masks, lambda mask: mask.bitwiseXOR(value))  # a second parameter would get the mask's index


def split_crowds(prints: DataFrame, block_prints: int) -> DataFrame:
    """``meeting`` and ``bits``: the fingerprints (``bits``) sent to their anchors, crowded anchors in blocks.

    The fingerprints at an anchor are dealt over blocks of about ``block_prints``, and every two of its blocks
    meet, so a task holds two blocks at most and each pair still meets. One fingerprint in 16 tells how crowded
    an anchor is; that decides only how the work is dealt out. Meetings whose hashes agree just share a task.
    """
    place = F.xxhash64("bits")
    sent = prints.select(F.explode(_anchors(F.col("bits"))).alias("anchor"), "bits")
    crowds = sent.where(F.pmod(place, F.lit(16)) == 0).groupBy("anchor").agg(
        F.ceil(16 * F.count("*") / block_prints).alias("blocks")).where("blocks > 1")
    crowds = F.broadcast(materialise(crowds))  # the code has about four million anchors in all
    own = F.pmod(F.shiftright(place, 4), F.col("blocks"))
    met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.xxhash64(
        "anchor", F.least(own, other), F.greatest(own, other)))
    return sent.join(crowds, "anchor", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array("anchor")).otherwise(met)).alias("meeting"), "bits")


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE, block_prints: int = BLOCK_PRINTS) -> DataFrame:
    """Edges (``a``, ``b``) that connect distinct fingerprints (``bits``) within ``max_distance``.

    Fingerprints that are connected where they meet come out connected, by as few edges as that takes:
    a group of n fingerprints gives fewer than n edges for each meeting, not all its pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the anchors cover distances from 0 to {MAX_DISTANCE}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [np.empty((2, 0), dtype=np.int64)], 0
        for batch in batches:
            held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
            count += len(batch)
            if count >= ROWS_AT_ONCE:
                rows = np.concatenate(held, axis=1)
                whole = np.searchsorted(rows[0], rows[0, -1])
                yield from near_pairs(rows[0, :whole], rows[1, :whole], max_distance)
                held, count = [rows[:, whole:]], 0
        yield from near_pairs(*np.concatenate(held, axis=1), max_distance)

    return (split_crowds(prints, block_prints).repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(compare, "a long, b long").distinct())


def near_pairs(anchors: np.ndarray, bits: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Edges among the fingerprints of each anchor (or meeting of two blocks); ``anchors`` is sorted."""
    if not len(anchors):
        return
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    sizes = np.diff(np.r_[starts, len(anchors)])
    for start, size in zip(starts[sizes > SMALL_ANCHOR], sizes[sizes > SMALL_ANCHOR]):
        yield from _spanning_edges(bits[start:start + size], max_distance)
    ends = np.repeat(starts + sizes, sizes)
    later = np.where(np.repeat(sizes, sizes) > SMALL_ANCHOR, 0, ends - np.arange(len(bits)) - 1)
    step, left = 1, np.flatnonzero(later)
    while len(left):  # each fingerprint with the next one at its anchor, then with the one after that, and so on
        near = left[np.bitwise_count((bits[left] ^ bits[left + step]).view(np.uint64)) <= max_distance]
        if len(near):
            yield _edges(bits[near], bits[near + step])
        step += 1
        left = left[later[left] >= step]


def _spanning_edges(bits: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    """A spanning tree of each connected group, found by searching outwards from one member."""
    rest = np.unique(bits)
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_distance
            if near.any():
                yield _edges(np.full(near.sum(), at), rest[near])
                waiting.extend(rest[near])
                rest = rest[~near]


def _edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the smallest doc_id of the group),
    ``text_key`` (a hash of the text) and ``kept``, true for the group's first document: that with the smallest
    doc_id, null last. Repeated rows stay and are marked alike. A row without a doc_id takes part and gets a
    component_id if another member has one. Blank texts share fingerprint zero and are linked like any others.
    """
    prints = materialise(fingerprints(docs, shingle_words))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    classes = materialise(prints.groupBy("bits").agg(F.min(place).alias("first")))
    groups = connected_components(links(classes, max_distance))
    members = classes.join(groups, classes.bits == groups.node, "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first").alias("first"))
    named = members.drop("first").join(smallest, "component").select("bits", "first")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), "text_key", (place == F.col("first")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id."""
    first = near_duplicates(docs, shingle_words, max_distance).where("kept").select(
        F.struct("doc_id", "text_key").alias("place")).distinct()
    place = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    # One key of one type serves the join and the removal of repeated rows, so texts are shuffled once.
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                        place.cast(first.schema["place"].dataType).alias("place"))
    return keyed.join(first, "place", "left_semi").dropDuplicates(["place"]).select("row.*")
