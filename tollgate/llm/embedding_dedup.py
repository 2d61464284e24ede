"""Near-duplicate embeddings by product quantisation.

Unit vectors are filed in inverted lists by their nearest coarse centroid, and what is left of each after taking
the centroid off is coded by subspace. Of two lists that may hold neighbours, the vectors of one visit the other. A
visitor reads its products with the codes there from lookup tables, and drops those that are too far even if the
coding error lay in its favour. What remains is compared by the exact cosine. Only counts and a forest of links leave
a list, so a group of n copies gives on the order of n rows, not n squared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tollgate.llm.common import connected_components, materialise
from tollgate.llm.nearest import matrix, usable

LEAST_COSINE = 0.93
SAMPLE_ROWS = 20_000
SUBSPACES, CODES = 8, 64
LIST_ROWS = 512
BLOCK_ROWS = 4096


def kmeans(points: np.ndarray, k: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """At most ``k`` centroids of ``points``."""
    rng = np.random.default_rng(seed)
    centres = points[rng.permutation(len(points))[:k]]
    for _ in range(rounds):
        own = nearest_centre(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres ** 2).sum(axis=1) / 2
    return np.concatenate([np.argmax(points[i:i + 4096] @ centres.T - half, axis=1)
                           for i in range(0, len(points), 4096)] or [np.zeros(0, dtype=int)])


class Quantiser:
    """Coarse centroids and subspace codebooks for unit vectors of one width; a few megabytes at most."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.lists = kmeans(sample, max(1, min(lists, len(sample) // 10)))
        rest = sample - self.lists[nearest_centre(sample, self.lists)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [kmeans(rest[:, p], CODES) for p in self.parts]

    @cached_property
    def gaps(self) -> np.ndarray:
        """The distances between all coarse centroids."""
        squares = (self.lists ** 2).sum(axis=1)
        return np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.lists @ self.lists.T, 0))

    def encode(self, unit: np.ndarray, at: int) -> np.ndarray:
        """Codes of vectors filed in list ``at``: a column for each subspace."""
        rest = unit - self.lists[at]
        return np.stack([nearest_centre(rest[:, p], book) for p, book in zip(self.parts, self.books)], axis=1)

    def decoded(self, codes: np.ndarray, at: int) -> np.ndarray:
        return self.lists[at] + np.concatenate([b[c] for b, c in zip(self.books, codes.T)], axis=1)

    def bounds(self, unit: np.ndarray, at: int, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors filed in list ``at``, and the least product of each with a unit vector near it.

        By the triangle inequality for angles, a near vector is no farther from the code than the filed vector is, plus
        the angle of ``least_cosine``.
        """
        codes = self.encode(unit, at)
        known = self.decoded(codes, at)
        length = np.linalg.norm(known, axis=1)
        cosine = (known * unit).sum(axis=1) / np.maximum(length, np.finfo(float).tiny)
        angle = np.arccos(np.clip(cosine, -1, 1)) + math.acos(max(-1.0, min(1.0, least_cosine)))
        return codes, length * np.cos(np.minimum(angle, np.pi)) - 1e-5  # more than the rounding of single precision

    def near(self, visitors: np.ndarray, codes: np.ndarray, least: np.ndarray, at: int) -> np.ndarray:
        """Which (visitor, filed vector) pairs may be near, by table lookups in the ``bounds`` of a list; never misses one."""
        product = np.repeat((visitors @ self.lists[at]).astype(np.float32)[None], len(codes), axis=0)
        for part, book, code in zip(self.parts, self.books, codes.T):
            product += (book @ visitors[:, part].T).astype(np.float32)[code]  # a row for each code, so whole rows are copied
        return (product >= least[:, None]).T

    @cached_property
    def turns(self) -> np.ndarray:
        """Whether vectors of one list visit another: their own always, and of two lists one the other, evenly dealt."""
        order = np.arange(len(self.lists))
        apart = order - order[:, None]
        return (apart > 0) == (apart % 2 == 1)

    def visits(self, unit: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list of each vector, and the (vector, list) pairs to look in.

        A neighbour within ``reach`` is filed in another list only if it lies beyond the plane halfway between both
        centroids, so lists behind planes farther than ``reach`` are left out. That holds from both sides, so one visits.
        """
        own = nearest_centre(unit, self.lists)
        half = (self.lists ** 2).sum(axis=1) / 2
        score = unit @ self.lists.T - half
        best = score[np.arange(len(unit)), own]
        within = best[:, None] - score <= reach * self.gaps[own] + 1e-7  # more than any rounding
        return own, *np.nonzero(within & self.turns[own])


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is ``least_cosine`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns for each row ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest vec_id reachable, its own included) and ``kept`` (whether that is its
    own). Rows without a label or a usable vector link with nothing, nor do rows without a vec_id. Equal vectors
    are compared once, as a class. The codebooks come from at most about SAMPLE_ROWS vectors; every vector is filed.
    """
    key = [F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")]
    rows = vectors.select("vec_id", "label", "embedding", key[0].alias("h1"), key[1].alias("h2"), (
        usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).alias("compared"))
    classes = materialise(rows.where("compared").groupBy("label", "h1", "h2").agg(
        F.min("vec_id").cast("long").alias("class"), F.count("*").alias("members"), F.first("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding")))
    found = [_links(classes.where(F.col("width") == r.width), r.n, r.labels, least_cosine) for r in
             classes.groupBy("width").agg(F.count("*").alias("n"), F.countDistinct("label").alias("labels")).collect()]
    if not found:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias(
            "component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionAll(more)
    links = materialise(links)
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    named = classes.select("label", "h1", "h2", "class").join(counts, "class", "left").join(
        groups, F.col("class") == F.col("node"), "left").select(
        "label", "h1", "h2", F.coalesce("links", F.lit(1)).alias("links"), F.coalesce("component", "class").alias("component"))
    joined = rows.drop("embedding").withColumn("label", F.when(F.col("compared"), F.col("label"))).join(
        named, ["label", "h1", "h2"], "left")
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    return joined.select("vec_id", (F.coalesce("links", F.lit(1)) - 1).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _links(classes: DataFrame, total: int, labels: int, least_cosine: float) -> DataFrame:
    """``class``, ``links`` (rows near it, its own included) and ``root`` (a class it is connected with)."""
    reach = math.sqrt(max(0.0, 2 - 2 * least_cosine))
    share = SAMPLE_ROWS / total
    chosen = F.pmod(F.xxhash64("class"), F.lit(1 << 20)) < share * (1 << 20)
    sample = classes.where(chosen).orderBy("class").select("embedding").toArrow()
    if not len(sample):
        sample = classes.orderBy("class").limit(1000).select("embedding").toArrow()
    coder = Quantiser(_unit(matrix(sample.column(0))), math.ceil(total / labels / LIST_ROWS))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2048) for i in range(0, len(batch), 2048)):
                own, who, where = coder.visits(_unit(matrix(pa.chunked_array([part.column("embedding")]))), reach)
                ends = np.searchsorted(who, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own), pa.ListArray.from_arrays(ends, where)],
                                                 names=[*part.schema.names, "home", "visits"])

    filed = materialise(classes.select("class", "members", "label", "embedding").mapInArrow(
        file, f"class long, members long, label {dict(classes.dtypes)['label']}, "
              f"embedding {dict(classes.dtypes)['embedding']}, home long, visits array<long>"))

    # Long lists are cut into blocks, so that no task holds more than a block of visitors and one of filed vectors.
    visits = filed.withColumn("list", F.explode("visits")).withColumn("at_home", F.col("home") == F.col("list"))
    sizes = visits.groupBy("label", "list").agg(
        F.ceil(F.count_if("at_home") / BLOCK_ROWS).alias("filed"), F.ceil(F.count("*") / BLOCK_ROWS).alias("visiting"))
    sizes = materialise(sizes.where("filed > 0"))  # a small table, once its size is known, joins without shuffling vectors
    place = F.xxhash64("class")
    keys, columns = ["label", "list", "v", "f"], ["class", "members", "embedding"]
    visiting = visits.join(sizes, ["label", "list"]).select(
        "label", "list", F.pmod(place, "visiting").alias("v"), F.explode(F.expr("sequence(0, filed - 1)")).alias("f"),
        *columns, "at_home")
    at_home = filed.withColumnRenamed("home", "list").join(sizes, ["label", "list"]).select(
        "label", "list", F.explode(F.expr("sequence(0, visiting - 1)")).alias("v"), F.pmod(place, "filed").alias("f"), *columns)

    def compare(key: tuple, visitors: pa.Table, filed: pa.Table) -> pa.Table:
        out = [np.zeros(0, dtype=np.int64)] * 3
        if len(visitors) and len(filed):
            sides = [(t["class"].to_numpy(), t["members"].to_numpy(), _unit(matrix(t["embedding"]))) for t in (visitors, filed)]
            out = near_classes(coder, key[1].as_py(), *sides, visitors["at_home"].to_numpy(), least_cosine)
        return pa.table([pa.array(c) for c in out], names=["class", "links", "root"])

    at_home = at_home.select(*(F.col(c).alias(c) for c in keys + columns))  # or both sides would share columns
    return visiting.groupBy(*keys).cogroup(at_home.groupBy(*keys)).applyInArrow(compare, "class long, links long, root long")


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def near_classes(coder: Quantiser, at: int, visitors: tuple, filed: tuple, at_home: np.ndarray,
                 least_cosine: float) -> list[np.ndarray]:
    """Links between visitors and vectors filed in list ``at``; both are (class, members, unit vectors).

    Vectors ``at_home`` in the list visit one another, so each counts its own links. Others are not visited in turn, so
    their links count for both sides.
    """
    ids, visiting_members, unit = visitors
    filed_ids, filed_members, filed_unit = filed
    codes, least = coder.bounds(filed_unit, at, least_cosine)
    hit = np.zeros((len(ids), len(filed_ids)), dtype=bool)
    links, back = np.zeros(len(ids)), np.zeros(len(filed_ids))
    counted, counted_back = filed_members.astype(np.float64), np.where(at_home, 0.0, visiting_members)
    for first in range(0, len(ids), 512):
        own = slice(first, first + 512)
        near = coder.near(unit[own], codes, least, at)
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        hit[np.ix_(first + rows, columns)] = unit[own][rows] @ filed_unit[columns].T >= least_cosine
        hit[own] |= ids[own, None] == filed_ids  # a class is near itself, however its product rounds
        links[own] = hit[own] @ counted
        back += counted_back[own] @ hit[own]
    rows, columns = np.flatnonzero(hit.any(axis=1)), np.flatnonzero(hit.any(axis=0))
    hit = hit[np.ix_(rows, columns)]
    left, right = ids[rows], filed_ids[columns]
    while len(left):
        order = np.argsort(left)
        right = left[order][hit[order].argmax(axis=0)]  # the first hit is the smallest
        order = np.argsort(right)
        new = np.minimum(left, right[order][hit[:, order].argmax(axis=1)])
        if (new == left).all():
            break
        left = new
    told = (back[columns] > 0) | (right != filed_ids[columns])  # the rest say nothing new
    return [np.concatenate([ids[rows], filed_ids[columns][told]]),
            np.concatenate([links[rows], back[columns][told]]).astype(np.int64),
            np.concatenate([left, right[told]])]
