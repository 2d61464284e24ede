"""Toxicity scores from class-conditional Kneser-Ney language models.

One model is learnt from documents labelled toxic and one from ordinary ones. Both discount what they have seen, and hand the
rest to backoff counts that they share: in how many documents of the whole corpus, whatever their labels, a word occurs. So a
word that neither class has seen, or each only once or twice, says little for either.

A document is judged by two length-normalised comparisons of its likelihoods under both models: the mean over its words of
the log ratio, and the log of the mean ratio, which a few toxic words in a long text still raise. A logistic curve fitted on
labelled documents that the models haven't seen turns them into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tollgate.llm.common import join_labels, materialise

BUCKETS = 1 << 20
DISCOUNT = 0.75
CUTOFF = 0.3
MOST_RATIO = 8.0   # natural logarithm, of one word in the mean ratio
TO_SPACE = bytes(32 if re.match(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]", bytes([c])) else c for c in range(256))


def word_codes(text: str) -> np.ndarray:
    """A bucket number for each word of ``text``: letters and digits, without regard to case."""
    found = text.lower().encode("utf-8", "replace").translate(TO_SPACE).split()
    return np.fromiter(map(crc32, found), dtype=np.int64, count=len(found)) % BUCKETS


@dataclass
class ToxicityModel:
    """Both models as one table, and the logistic curve. Their size has a fixed bound."""

    ratio: np.ndarray      # by word: log of toxic over ordinary probability
    curve: np.ndarray      # weight of the mean log ratio, weight of the log mean ratio, constant

    def evidence(self, text: str) -> tuple[float, float]:
        """The mean log ratio and the log mean ratio of a text; zero for a text without words."""
        ratios = self.ratio[word_codes(text)]
        return (ratios.mean(), np.log(np.exp(np.minimum(ratios, MOST_RATIO)).mean())) if len(ratios) else (0.0, 0.0)

    def score(self, texts: list[str]) -> np.ndarray:
        """Between 0 and 1 for each text, higher if a toxic label is likelier."""
        found = np.array([self.evidence(text) for text in texts], dtype=float).reshape(-1, 2)
        return 1 / (1 + np.exp(-np.clip(found @ self.curve[:2] + self.curve[2], -50, 50)))


def train(docs: DataFrame, labelled: DataFrame, most_curve_docs: int = 20_000) -> ToxicityModel | None:
    """Fit the model on ``docs`` (``doc_id``, ``text``) and ``labelled`` (``doc_id``, ``toxic`` 0 or 1).

    Word counts cover all documents and all labels but those for the curve, which comes from at most about
    ``most_curve_docs`` labelled documents, chosen by a hash of doc_id. Repeated rows count each time.
    Returns None if either class has no labelled document.
    """
    labelled = materialise(labelled.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
                           .agg(F.max("toxic").cast("int").alias("toxic")))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    for_curve = (F.pmod(F.hash("doc_id"), F.lit(4)) == 0) & (draw < 4 * most_curve_docs / max(labelled.count(), 1))
    texts = join_labels(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                        labelled.withColumn("for_curve", for_curve))

    counts = texts.select("text", F.when(~F.col("for_curve"), F.col("toxic")).alias("toxic")).mapInArrow(
        _count, "word long, docs long, toxic long, ordinary long")
    counts = counts.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("docs", "toxic", "ordinary"))).toArrow()
    ratio = _log_ratios(*(c.to_numpy() for c in counts.columns))
    if ratio is None:
        return None
    model = ToxicityModel(ratio, np.zeros(3))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.float64()) for c in zip(*found)), batch.column(1)],
                                             names=["log_ratio", "ratio", "toxic"])

    rows = texts.where("for_curve").select("text", "toxic").mapInArrow(measure, "log_ratio double, ratio double, toxic int").toArrow()
    x = np.stack([rows.column(i).to_numpy() for i in range(2)], axis=1)
    model.curve = fit_curve(x, rows.column(2).to_numpy().astype(float))
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of one task: how many documents hold it, and how often either class does."""
    totals = np.zeros((3, BUCKETS), dtype=np.int64)
    for batch in batches:
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
            codes = word_codes(text)
            words, times = np.unique(codes, return_counts=True)
            totals[0, words] += 1
            if toxic is not None:
                totals[2 - toxic, words] += times
    words = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (words, *totals[:, words])], names=["word", "docs", "toxic", "ordinary"])


def _log_ratios(words: np.ndarray, docs: np.ndarray, *by_class: np.ndarray) -> np.ndarray | None:
    """By word: the log of its Kneser-Ney probability in toxic text over that in ordinary text."""
    if not all(own.sum() for own in by_class):
        return None
    shared = np.full(BUCKETS, 0.5)
    shared[words] += docs
    shared /= shared.sum()
    logs = []
    for own in by_class:
        known = np.zeros(BUCKETS)
        known[words] = np.maximum(own - DISCOUNT, 0)
        logs.append(np.log((known + DISCOUNT * (own > 0).sum() * shared) / own.sum()))
    return (logs[0] - logs[1]).astype("f4")


def fit_curve(x: np.ndarray, toxic: np.ndarray, steps: int = 50, penalty: float = 1e-3) -> np.ndarray:
    """Weights and constant of a logistic regression, by Newton's method on scaled columns."""
    if not len(x) or toxic.min() == toxic.max():
        return np.array([0.0, 4.0, -4.0])
    scale = np.maximum(x.std(axis=0), 1e-9)
    columns = np.c_[x / scale, np.ones(len(x))]
    weights = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
        slope = columns.T @ (p - toxic) + penalty * len(x) * weights * [1, 1, 0]
        bend = (columns * np.maximum(p * (1 - p), 1e-9)[:, None]).T @ columns + penalty * len(x) * np.diag([1, 1, 0])
        move = np.linalg.solve(bend + 1e-9 * np.eye(3), slope)
        weights -= move
        if np.abs(move).max() < 1e-6:
            break
    return weights / [*scale, 1]


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """The score (0 to 1) of a text. Null and empty texts are scored as texts without evidence; without a model all are 0."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return F.lit(0.0) if model is None else score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, cutoff: float = CUTOFF) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 if the score reaches ``cutoff``, else 0) of each row of ``docs``."""
    return docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= cutoff).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, cutoff: float = CUTOFF) -> DataFrame:
    """The rows of ``docs`` whose score stays below ``cutoff``, with all their columns as they are."""
    return docs.where(toxicity_score(F.col("text"), model) < cutoff)
