"""From raw documents to packed training sequences, in stages that each read what the last one wrote.

No stage needs a value in any column: null and blank texts pass until the sources are mixed, null sources count as one source,
and repeated rows are copies of one another. Columns that stages do not need keep their values, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tollgate.llm import line_dedup, mixing, packing, simhash, toxicity
from tollgate.llm.common import materialise
from tollgate.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the toxicity models reject."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops later copies of line runs, and documents of which nothing else is left."""
    cleaned = line_dedup.remove_repeated_lines(docs).where("text is null or text <> '' or size(removed_lines) = 0")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws the sources by weight; a document may come in several pieces, and twice."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fits the pieces, with their text, into sequences of equal length."""
    return packing.pack(docs, texts=True)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; each stage's result is written before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir))
    return docs
