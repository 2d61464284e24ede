"""Jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tollgate.llm import (embedding_dedup, importance, language_id, line_dedup, mixing, nearest, packing, simhash,
                          token_alignment, toxicity, url_reputation)
from tollgate.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of which documents make up each training sequence of 2,048 words."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the line runs that also stand in an earlier document."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be toxic, by models that never see a quarter of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from each document; repeated rows stay apart."""
    pieces = mixing.mix(read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", F.monotonically_increasing_id().alias("input_row")))
    return pieces.groupBy("input_row", "doc_id", "source", "size", "source_size", "target").agg(
        F.sum("taken").cast("long").alias("taken")).select("doc_id", "size", "source_size", "target", "taken", "source")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near-duplicates each embedding has, and the group it belongs to."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled good."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return importance.resample(read_table(spark, data_dir, "documents"), labels)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to block by rules and host reputation. A page shares its id with the labelled document made of it."""
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), F.greatest(1 - F.col("quality"), F.col("toxic")).alias("bad"))
    return url_reputation.judge_urls(read_table(spark, data_dir, "pages"), labels)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    return language_id.identify_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How well the tokens of a byte-level and a piece tokenizer, in the folder ``tokenizers``, match in each document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    sides = [token_alignment.TokenizerFile.read(spark, os.path.join(folder, name))
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.alignment_digests(read_table(spark, data_dir, "documents"), *sides)
