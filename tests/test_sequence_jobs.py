"""Sequence, set and text jobs: reference SQL, brute force and hand-built cases."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tollgate.functions.text import wrap_pattern
from tollgate.operators import sequence_sql as S
from tollgate.operators import sequences, sets, structs, text
from tollgate.plans import sequence_jobs as jobs

CASES = {
    "run_lengths": S.RUN_LENGTHS_SQL,
    "dedup_within_blocks": S.DEDUP_WITHIN_BLOCKS_SQL,
    "apply_removals": S.APPLY_REMOVALS_SQL,
    "mean_score_per_key": S.MEAN_SCORE_PER_KEY_SQL,
    "distinct_average": S.DISTINCT_AVERAGE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf_dir, check_sql, name):
    check_sql(getattr(jobs, name)(spark, sf_dir), CASES[name], sf_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_on_odd_rows(spark, odd_dir, check_sql, name):
    check_sql(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)


def test_run_lengths_across_many_slices(spark):
    rng = random.Random(7)
    rows, expected = [], []
    for hacker in range(3):
        values = [rng.choice("xy") for _ in range(200)] if hacker else ["x", "x", "y", "x"]
        for i, v in enumerate(values):
            rows.append((hacker, hacker * 1000 + i, v))
        run = 0
        for i, v in enumerate(values):
            if i == 0 or values[i - 1] != v:
                run += 1
                expected.append([hacker, run, v, 0])
            expected[-1][3] += 1
    df = spark.createDataFrame(rows, "hacker_id bigint, submission_id bigint, challenge_id string")
    got = sequences.run_lengths(df, slice_width=7).orderBy("hacker_id", "run_no").collect()
    assert [list(r) for r in got] == expected


def test_blocks_keep_first_per_value(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate("aabaccdd")],
                               "hacker_id bigint, submission_id bigint, challenge_id string")
    got = [tuple(r) for r in sequences.dedup_within_blocks(df, 3, slice_width=2)
           .orderBy("submission_id").collect()]
    assert got == [(1, 1, 0, "a"), (1, 1, 2, "b"), (1, 2, 3, "a"), (1, 2, 4, "c"), (1, 3, 6, "d")]


@pytest.mark.parametrize("largest", [2, 5000])
def test_allocation_respects_stock(spark, largest):
    rng = random.Random(3)
    requests = [(i % 4, float(rng.randint(1, 9)), None if i % 11 == 0 else i // 3, i) for i in range(60)]
    stock = {0: 1, 1: largest, 2: None}
    df = spark.createDataFrame(requests, "item int, price double, ts bigint, event_id bigint") \
        .withColumn("ts", F.timestamp_seconds("ts"))
    st = spark.createDataFrame(list(stock.items()), "item int, stock int")
    got = sequences.allocate_stock(df, st).collect()[0]
    filled, revenue = 0, 0.0
    for item, cap in stock.items():
        mine = sorted((r for r in requests if r[0] == item),
                      key=lambda r: (r[2] is None, r[2] or 0, r[3]))[: cap or 0]
        filled += len(mine)
        revenue += sum(r[1] for r in mine)
    assert (got.filled_requests, got.revenue) == (filled, revenue)


def test_allocation_example(spark):
    df = spark.createDataFrame([(1, 10.0, 1, 1), (1, 99.0, 2, 2)], "item int, price double, ts bigint, event_id bigint") \
        .withColumn("ts", F.timestamp_seconds("ts"))
    st = spark.createDataFrame([(1, 1)], "item int, stock int")
    assert tuple(sequences.allocate_stock(df, st).collect()[0]) == (1, 10.0)


def test_removals_keep_empty_keys(spark):
    vals = spark.createDataFrame([(1, 5), (1, 5), (1, 7), (2, None), (3, 7)], "hacker_id bigint, score int")
    rem = spark.createDataFrame([(7,), (100,)], "score int")
    got = dict(tuple(r) for r in sets.apply_removals(vals, rem).collect())
    assert got == {1: 5, 2: 0, 3: 0}


def test_capitalize_keeps_spacing(spark):
    # made-up names for the test
    df = spark.createDataFrame([(1, "12xy o'ne a-B"), (2, "  łukasz  nowak "), (3, None), (4, "美 x")],
                               "hacker_id bigint, name string")
    got = {r.hacker_id: r.capitalized for r in text.capitalize_names(df).collect()}
    assert got == {1: "12xy O'ne A-b", 2: "  Łukasz  Nowak ", 3: None, 4: "美 X"}


def _greedy_wrap(words, width):
    tokens = []
    for w in words:
        while len(w) > width:
            tokens.append(w[:width])
            w = w[width:]
        tokens.append(w)
    lines, cur = [], ""
    for t in tokens:
        if not cur:
            cur = t
        elif len(cur) + 1 + len(t) <= width:
            cur += " " + t
        else:
            lines.append(cur)
            cur = t
    if cur:
        lines.append(cur)
    return lines


@pytest.mark.parametrize("width", [1, 2, 5, 12, 80])
def test_wrap_matches_brute_force(spark, width):
    rng = random.Random(width)
    docs = []
    for i in range(40):
        words = ["".join(rng.choice("abcdé") for _ in range(rng.choice([1, 2, 4, 7, 13, 30])))
                 for _ in range(rng.randint(0, 25))]
        seps = [rng.choice([" ", "  ", "\t", "\n", "  "]) for _ in words]
        docs.append((i, "".join(s + w for s, w in zip(seps, words)) + rng.choice(["", " ", "\n"])))
    docs.append((99, None))
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = {}
    for r in text.wrap_documents(df, width).collect():
        got.setdefault(r.doc_id, []).append((r.line_no, r.line))
    for doc_id, body in docs:
        expect = _greedy_wrap(body.split(), width) if body else []
        lines = [line for _, line in sorted(got.get(doc_id, []))]
        assert lines == expect, (doc_id, body)
    assert re.compile(wrap_pattern(5).replace("(?U)", ""))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wrap_documents_table(spark, sf_dir, odd_dir, folder):
    import duckdb

    data = sf_dir if folder == "sf0.01" else odd_dir
    got = jobs.wrap_documents(spark, data)
    docs = dict(duckdb.sql(f"SELECT doc_id, text FROM '{data}/documents.parquet'").fetchall())
    lines = {}
    for r in got.collect():
        lines.setdefault(r.doc_id, []).append((r.line_no, r.line))
    for doc_id, body in docs.items():
        expect = _greedy_wrap(body.split(), 80) if body else []
        assert [ln for _, ln in sorted(lines.get(doc_id, []))] == expect


def test_checked_division_cases(spark):
    df = spark.createDataFrame([("-7", "2"), ("1", "0"), ("2", "$"), ("x", "0"), (None, "1"), ("7", "-2"),
                                ("9223372036854775808", "1"), ("+6", "3"), (" 6", "3")], "a string, b string")
    got = [(r.quotient, r.reason) for r in text.checked_division(df).collect()]
    assert got == [(-4, None), (None, "zero_divisor"), (None, "parse_error"), (None, "parse_error"),
                   (None, "parse_error"), (-4, None), (None, "parse_error"), (2, None), (None, "parse_error")]


def test_flatten_structs(spark):
    df = spark.createDataFrame([(1, (5, "a"), [1])], "id int, s struct<k:bigint,t:string>, arr array<int>")
    out = structs.flatten_structs(df)
    assert out.columns == ["id", "arr", "s_k", "s_t"] and tuple(out.collect()[0]) == (1, [1], 5, "a")
    clash = spark.createDataFrame([(1, (5,))], "s_k int, s struct<k:bigint>")
    with pytest.raises(ValueError):
        structs.flatten_structs(clash)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from("xyz")), min_size=1, max_size=60), st.integers(1, 9))
def test_run_lengths_add_up_to_row_counts(spark, rows, width):
    df = spark.createDataFrame([(h, i, v) for i, (h, v) in enumerate(rows)],
                               "hacker_id bigint, submission_id bigint, challenge_id string")
    runs = sequences.run_lengths(df, slice_width=width).collect()
    per_hacker = {}
    for r in runs:
        per_hacker[r.hacker_id] = per_hacker.get(r.hacker_id, 0) + r.run_length
    expected = {}
    for h, _ in rows:
        expected[h] = expected.get(h, 0) + 1
    assert per_hacker == expected


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 30)), min_size=1, max_size=60),
       st.dictionaries(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 6)), max_size=6))
def test_allocation_never_exceeds_stock(spark, requests, stock):
    df = spark.createDataFrame([(item, 1.0, t, i) for i, (item, t) in enumerate(requests)],
                               "item int, price double, ts bigint, event_id bigint") \
        .withColumn("ts", F.timestamp_seconds("ts"))
    st_df = spark.createDataFrame(list(stock.items()) or [(99, 0)], "item int, stock int")
    got = sequences.allocate_stock(df, st_df).collect()[0]
    bound = sum(min(stock.get(item) or 0, sum(1 for it, _ in requests if it == item))
                for item in {it for it, _ in requests} if item in stock)
    assert got.filled_requests == bound and got.revenue == float(bound)
