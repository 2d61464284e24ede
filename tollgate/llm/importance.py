"""Choosing text that resembles good text, by importance resampling.

Two generative models of hashed words and word pairs are learnt: one from target documents, one from all. The
logarithm of the ratio of what they make of a document is its weight. Adding Gumbel noise and taking the largest
draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tollgate.llm.common import join_labels, materialise
from tollgate.operators.quantiles import kth_smallest

BUCKETS = 10_000
TOKENS = re.compile(rb"[0-9a-z\x80-\xff]+|[^\s0-9a-z\x80-\xff]+")
PAIR = np.uint32(2_654_435_761)  # spreads the first word's code before the second is added


def ngram_buckets(text: str) -> np.ndarray:
    """Bucket numbers of the words, runs of punctuation and pairs of neighbours in a text."""
    found = TOKENS.findall(text.lower().encode("utf-8", "replace"))
    codes = np.fromiter(map(crc32, found), dtype=np.uint32, count=len(found))
    return np.concatenate([codes, codes[:-1] * PAIR + codes[1:]]) % BUCKETS


def log_ratios(docs: DataFrame) -> np.ndarray:
    """By bucket, the log of target over raw probability; ``docs`` has ``text`` and ``target`` (true for target text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, target in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                totals[0] += own
                if target:
                    totals[1] += own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals[0]), pa.array(totals[1])],
                                         names=["bucket", "raw", "target"])

    counts = docs.select(F.coalesce("text", F.lit("")).alias("text"), "target").mapInArrow(
        count, "bucket long, raw long, target long")
    rows = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    totals = np.ones((2, BUCKETS))
    totals[:, rows.bucket] += [rows.raw, rows.target]
    raw, target = np.log(totals / totals.sum(axis=1, keepdims=True))
    return target - raw


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None) -> DataFrame:
    """Draw documents that resemble the good ones.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``good`` (0 or 1) for some of them. Returns ``doc_id``,
    ``log_weight`` and ``draw`` (the weight with its noise) of the rows drawn: ``share`` of all, by default
    the share of good ones among the labelled. The noise depends on doc_id and text alone, so reruns agree.
    Null and empty texts have weight 0. Without good labels every weight is 0.
    """
    labels = materialise(labels.groupBy("doc_id").agg(F.max("good").alias("good")))
    if share is None:
        share = labels.agg(F.avg("good")).first()[0] or 1.0
    ratios = log_ratios(join_labels(docs.select("doc_id", "text"), labels).select("text", (F.col("good") == 1).alias("target")))

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: float(ratios[ngram_buckets(text)].sum())).astype("float64")

    even = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighed = materialise(docs.select("doc_id", weight(F.coalesce("text", F.lit(""))).alias("log_weight"),
                                      (-F.log(-F.log(even))).alias("noise")))
    drawn = weighed.select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("draw"))
    total = weighed.count()
    left_out = total - round(share * total)
    return drawn if left_out <= 0 else drawn.where(F.col("draw") > kth_smallest(drawn.select("draw"), "draw", left_out - 1))
