"""Words, materialised intermediate results and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tollgate.session import work_folder

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The runs of non-space characters of a text; none for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it from there.

    Later steps neither repeat the work nor depend on files of one executor, and Spark
    knows the size of what it reads, so it broadcasts only what is small.
    """
    folder = work_folder(df.sparkSession, "llm")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_labels(docs: DataFrame, labels: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """``docs`` left-joined with ``labels``, which has each ``doc_id`` once.

    At most ``most_rows`` labels go to every task, so that no text is shuffled; more are joined by shuffle.
    """
    return docs.join(F.broadcast(labels) if labels.count() <= most_rows else labels, "doc_id", "left")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge list (``a``, ``b``) can reach.

    Returns ``node`` and ``component`` for every node that is not the smallest of its
    component. Alternating large-star and small-star steps relink each node to the
    smallest neighbour; the edge list never grows, and the number of steps grows with
    the logarithm of the component sizes.
    """
    links = materialise(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = _state(links)
    while state[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = materialise(small.unionAll(least.select("a", F.col("root").alias("b"))).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of an edge list."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                           F.expr("bit_xor(xxhash64(b, a))")).first())
