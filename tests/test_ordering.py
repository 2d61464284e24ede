"""Sliced numbering, running sums and runs against brute force."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tollgate.operators.ordering import id_slice, number_rows, running_sum
from tollgate.tables import write_once

ROWS = st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), st.one_of(st.none(), st.integers(-50, 50)),
                          st.integers(0, 9)), min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


def _frame(spark, rows):
    return spark.createDataFrame([(g, o, v) for g, o, v in rows], "g int, o bigint, v bigint")


def _ordered(rows):
    groups = {}
    for g, o, v in rows:
        groups.setdefault(g, []).append((o, v))
    for g in groups:
        groups[g].sort(key=lambda t: (t[0] is not None, t[0] if t[0] is not None else 0))
    return groups


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.integers(1, 30))
def test_sliced_numbering_and_sums(spark, rows, width):
    df = _frame(spark, rows)
    bucket = id_slice("o", width)
    numbered = {(r.g, r.o): (r.n, r.s) for r in
                running_sum(number_rows(df, ["g"], ["o"], bucket, "n"), ["g"], ["o"], bucket, F.col("v"), "s").collect()}
    for g, seq in _ordered(rows).items():
        total = 0
        for i, (o, v) in enumerate(seq, start=1):
            total += v
            assert numbered[(g, o)] == (i, total)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.integers(-60, 60), st.sampled_from([None, 0, 1])),
                min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1])), st.integers(1, 20))
def test_run_numbers_match_brute_force(spark, rows, width):
    from tollgate.operators.ordering import number_runs

    df = _frame(spark, rows)
    got = {(r.g, r.o): r.run for r in number_runs(df, ["g"], ["o"], id_slice("o", width), "v", "run").collect()}
    for g, seq in _ordered(rows).items():
        run = 0
        for i, (o, v) in enumerate(seq):
            if i == 0 or seq[i - 1][1] != v:
                run += 1
            assert got[(g, o)] == run


@pytest.mark.parametrize("seconds", [120_000, 60])
def test_hot_types_copies_and_minutes_are_spread(spark, monkeypatch, seconds):
    from tollgate.operators.trips import running_payment_count

    n = 120_000
    base = spark.range(n).select(
        F.when(F.col("id") < n // 3, F.lit(7)).otherwise(F.col("id")).alias("trip_id"),
        F.when(F.col("id") % 10 == 0, F.lit(2)).otherwise(F.lit(1)).cast("int").alias("payment_type"),
        F.when(F.col("id") < n // 3, F.lit(0)).otherwise(F.col("id") % seconds).alias("sec"))
    trips = base.select("trip_id", "payment_type",
                        F.timestamp_seconds("sec").cast("timestamp_ntz").alias("tpep_pickup_datetime"))
    sorted_parts = []

    def keep(df, purpose):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would merge such small partitions
        try:
            sorted_parts.append(write_once(df, purpose))
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        return sorted_parts[0]

    monkeypatch.setattr("tollgate.operators.trips.write_once", keep)
    numbered = running_payment_count(trips)
    stats = {r.payment_type: r for r in numbered.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rows"), F.min("moving_payment_count").alias("lo"),
        F.max("moving_payment_count").alias("hi"),
        F.count_distinct("moving_payment_count").alias("distinct")).collect()}
    expected = {r.payment_type: r["count"] for r in trips.groupBy("payment_type").count().collect()}
    for payment, rows in expected.items():
        s = stats[payment]
        assert (s.rows, s.lo, s.hi, s.distinct) == (rows, 1, rows, rows)
    per_task = [r["count"] for r in sorted_parts[0].groupBy(F.shiftright("place", 33)).count().collect()]
    assert max(per_task) < n // 4


def test_time_slices_ignore_the_session_zone(spark):
    import datetime as dt

    from tollgate.operators.ordering import time_slice

    # wall times around a daylight-saving gap in New York, stored without a zone
    times = [dt.datetime(2020, 3, 8, 1, 59), dt.datetime(2020, 3, 8, 2, 30), dt.datetime(2020, 3, 8, 3, 0)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        slices = [r.s for r in df.select(time_slice(df, "ts", 60).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert slices == sorted(slices) and len(set(slices)) == 3
