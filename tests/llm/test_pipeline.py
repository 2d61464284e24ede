"""The corpus pipeline over a small invented folder with odd rows, and the columns that its stages hand on."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.rows import documents, odd_rows, prose

RUDE = "zonk grubble fnord"   # invented stand-ins for insults


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    rng = random.Random(4)
    common = [prose(rng, 1) for _ in range(300)]
    rows = odd_rows(rng)
    for i in range(400):
        words = rng.choices(common, k=rng.randint(30, 90))
        if i % 8 == 0:
            words[5:5] = RUDE.split() * 3
        rows.append((1000 + i, " ".join(words), "abc"[i % 3]))
    rows += [(2000 + i, rows[-1][1], "c") for i in range(5)]   # copies of the last text
    documents(spark, rows).write.parquet(str(root / "documents.parquet"))
    labels = [(1000 + i, 1, int(i % 8 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(root / "labels.parquet"))
    return str(root), rows


def test_stages_keep_the_columns_of_documents(spark, folder):
    root, rows = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    given = (1, 2, 3, 0.5, 4, "x", "y")   # of every row, in columns whose names stages use themselves
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        found = docs.collect()
        assert docs.columns == spark.read.parquet(f"{root}/documents.parquet").columns
        assert found and all(tuple(row)[5:] == given for row in found), name
        docs = spark.createDataFrame(found, docs.schema)


def test_packed_text_holds_no_toxic_document_and_no_copy_twice(spark, folder):
    root, rows = folder
    packed = corpus_pipeline.run(spark, root).collect()
    ids = {row.doc_id for row in packed}
    toxic = {1000 + i for i in range(0, 400, 8)}
    assert not ids & toxic and not any(word in (row.text or "") for row in packed for word in RUDE.split())
    assert len(ids & ({2000 + i for i in range(5)} | {1399})) == 1   # which of the copies stays doesn't matter
    assert len(ids & {1000 + i for i in range(400)}) > 300


def test_empty_tables(spark, folder, tmp_path):
    root, _ = folder
    for table in ("documents", "labels"):
        spark.read.parquet(f"{root}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
