"""Language identification of web pages by combining evidence.

A page's text is scored by byte-trigram models learnt from documents of known language. Three more signs speak
for a language: the one that the markup declares, the suffix of the address, and the languages found elsewhere
on the host. How far each can be trusted is counted from all pages, by grouped aggregation; the host's
languages are smoothed by those of its registered domain, and these by those of all pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tollgate.llm.common import materialise
from tollgate.llm.url_reputation import host, registered_domain

BUCKETS = 1 << 14
MOST_EVIDENCE = 20.0   # in natural logarithms: neighbouring trigrams repeat each other's evidence
MOST_OTHER_EVIDENCE = 15.0   # of all other signs together, so that a clear text prevails on hosts of any size
SMOOTHING = 5.0
OPENING = re.compile(r"<(?:(!--)|(script|style|nav)\b)?", re.I)
CLOSING = {"!--": re.compile("-->")} | {
    name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "nav")}
DECLARED = r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]+)"


def page_text(markup: str) -> str:
    """What a reader sees of a page, without its navigation. An element that is never closed hides only its tag.

    The page is read once, whatever its tags: an ending that was not found is not searched for again.
    """
    kept, at, missing = [], 0, set()
    for opening in OPENING.finditer(markup):
        if opening.start() < at:
            continue
        name, end = opening[1] or (opening[2] or "").lower(), 0
        if name and name not in missing:
            found = CLOSING[name].search(markup, opening.end())
            if found:
                end = found.end()
            else:
                missing.add(name)
        end = end or markup.find(">", opening.end()) + 1
        if not end:   # without another > nothing ends any more
            break
        kept.append(markup[at:opening.start()])
        at = end
    return html.unescape(" ".join([*kept, markup[at:]]))


def trigrams(text: str) -> np.ndarray:
    """Bucket numbers of all runs of three bytes in a text, in lower case and with single spaces."""
    code = np.frombuffer(" ".join(["", *text.lower().split(), ""]).encode("utf-8", "replace"), dtype=np.uint8).astype(np.int64)
    return (code[:-2] * 40_503 + code[1:-1] * 1_009 + code[2:]) % BUCKETS if len(code) > 2 else code[:0]


def language_models(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each bucket in each; from all ``docs`` (``text``, ``lang``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                totals[lang] = totals.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                             names=["lang", "bucket", "n"])

    counts = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(
        count, "lang string, bucket long, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows.lang.unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[rows.lang.map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=int), rows.bucket.to_numpy(dtype=int)] += rows.n
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The language of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``docs`` has ``text`` and ``lang``, of which the models are learnt. Returns
    ``page_id``, ``language``, ``probability``, ``text_language`` (by the text alone; null without text) and ``declared``.
    Pages without text are judged by the other signs, and pages without an address as if they shared a nameless host. Of equally
    likely languages the first by name is taken. Pages of any length count whole, repeated rows each. Without documents the
    language is null.
    """
    languages, table = language_models(docs)
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("language"), F.lit(0.0).alias("probability"),
                            none.alias("text_language"), none.alias("declared"))

    @F.pandas_udf("array<double>")
    def likelihoods(markup: pd.Series) -> pd.Series:
        return markup.map(lambda page: _tempered(table @ np.bincount(trigrams(page_text(page)), minlength=BUCKETS)))

    name = host(F.col("url"))
    signs = materialise(pages.select(
        "page_id", likelihoods(F.coalesce("html", F.lit(""))).alias("text"), name.alias("host"),
        registered_domain(name).alias("domain"), F.substring_index(name, ".", -1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1)).alias("declared")))
    spoken = F.array(*map(F.lit, languages))
    clear = F.array_max("text") > F.array_min("text")
    signs = signs.withColumn("text_language", F.when(clear, F.get(spoken, _best(F.col("text")))))

    counts = [F.count_if(F.col("text_language") == lang).cast("double") for lang in languages]
    by_host = signs.groupBy("host", "domain", "suffix", "declared").agg(F.array(*counts).alias("n"))
    total = [F.sum(F.get("n", i)) for i in range(len(languages))]
    overall = by_host.agg(F.array(*total).alias("n")).select(_shares("n", F.transform("n", lambda n: F.lit(1.0))))
    domains = by_host.groupBy("domain").agg(F.array(*total).alias("n")).withColumn("all", overall.scalar())
    domains = domains.select("domain", _shares("n", F.col("all")).alias("prior"))
    hosts = by_host.groupBy("host", "domain").agg(F.array(*total).alias("n")).join(domains, "domain")
    hosts = hosts.select("host", F.transform(_shares("n", F.col("prior")), lambda p: F.log(p)).alias("host_evidence"))

    joined = signs.join(hosts, "host")
    others = F.col("host_evidence")
    for sign in ("declared", "suffix"):
        own = by_host.groupBy(sign).agg(F.array(*total).alias("n")).withColumn("all", by_host.agg(F.array(*total)).scalar())
        likelier = F.zip_with("n", "all", lambda n, every: F.log((n + 1) / (every + len(languages))))
        joined = joined.join(own.select(sign, likelier.alias(f"{sign}_evidence")), sign)
        others = F.zip_with(others, f"{sign}_evidence", lambda a, b: a + b)
    judged = joined.withColumn("others", others).withColumn("evidence", F.zip_with("text", "others", lambda text, other: (
        text + MOST_OTHER_EVIDENCE * F.tanh((other - F.array_max("others")) / MOST_OTHER_EVIDENCE))))
    odds = F.aggregate("evidence", F.lit(0.0), lambda total, x: total + F.exp(x - F.array_max("evidence")))
    return judged.select("page_id", F.get(spoken, _best(F.col("evidence"))).alias("language"), (1 / odds).alias("probability"),
                         "text_language", F.when(F.col("declared") != "", F.col("declared")).alias("declared"))


def _tempered(scores: np.ndarray) -> list[float]:
    """Log likelihoods relative to the best, none further below it than MOST_EVIDENCE."""
    return np.maximum(scores - scores.max(), -MOST_EVIDENCE).tolist()


def _best(scores: Column) -> Column:
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def _shares(counts: str, prior: Column) -> Column:
    """Shares of the languages, drawn towards ``prior`` as by SMOOTHING pages."""
    scale = F.aggregate(prior, F.lit(0.0), lambda a, b: a + b)
    seen = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, prior, lambda n, p: (n + SMOOTHING * p / scale) / (seen + SMOOTHING))
