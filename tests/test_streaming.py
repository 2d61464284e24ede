"""Streams: exactly-once ingestion across restarts, timed refresh, changed files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tollgate.operators import trips as trip_ops
from tollgate.streaming import changed_files, file_arrivals, periodic_refresh, trip_stream
from tollgate.tables import read_table

COLS = ("RecordId", "Name", "Notes")


def _write(root, rel, text, when=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if when is not None:
        stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def test_file_arrivals_exactly_once_across_restarts(spark, tmp_path):
    watch, target, ckpt = (str(tmp_path / p) for p in ("watch", "target", "ckpt"))
    old = dt.datetime(2019, 1, 1)
    _write(watch, "a/import_0.csv", "RecordId,Name,Notes\n1,a,\n1,a,\n", old)
    _write(watch, "readme.txt", "RecordId,Name,Notes\n99,no,\n")
    file_arrivals.ingest_new_files(spark, watch, COLS, target, ckpt)
    _write(watch, "b/c/import_1.csv", 'RecordId,Name,Notes\n2,b,"x, \\"y\\""\n', old - dt.timedelta(days=300))
    file_arrivals.ingest_new_files(spark, watch, COLS, target, ckpt)
    file_arrivals.ingest_new_files(spark, watch, COLS, target, ckpt)
    _write(watch, "import_2.csv", "RecordId,Name,Notes\n3,c,z\n", dt.datetime(2030, 1, 1))
    file_arrivals.ingest_new_files(spark, watch, COLS, target, ckpt)
    got = file_arrivals.ingested_rows(spark, target, COLS)
    assert sorted(tuple(r) for r in got.collect()) == [("1", "a", None), ("1", "a", None), ("2", "b", 'x, "y"'),
                                                       ("3", "c", "z")]


def test_a_batch_that_failed_is_read_again_whole(spark, tmp_path, monkeypatch):
    import pytest
    from pyspark.errors import StreamingQueryException

    watch, target, ckpt = (str(tmp_path / p) for p in ("watch", "target", "ckpt"))
    _write(watch, "a.csv", "RecordId,Name,Notes\n1,a,\n")
    file_arrivals.ingest_new_files(spark, watch, COLS, target, ckpt)
    _write(watch, "b.csv", "RecordId,Name,Notes\n2,b,\n")

    writer = file_arrivals.batch_writer

    def failing(folder):   # made-up failure between the records and the ledger
        def fail(*_):
            raise RuntimeError("no room")
        return fail if folder.startswith(ckpt) else writer(folder)

    monkeypatch.setattr(file_arrivals, "batch_writer", failing)
    with pytest.raises(StreamingQueryException):
        file_arrivals.ingest_new_files(spark, watch, COLS, target, ckpt)
    monkeypatch.undo()
    _write(watch, "c.csv", "RecordId,Name,Notes\n3,c,\n")
    for _ in range(2):
        file_arrivals.ingest_new_files(spark, watch, COLS, target, ckpt)
    got = file_arrivals.ingested_rows(spark, target, COLS)
    assert sorted(r.RecordId for r in got.collect()) == ["1", "2", "3"]


def test_periodic_refresh_appends_arrivals(spark, tmp_path, sf_dir):
    orders = read_table(spark, sf_dir, "shop_orders")
    source, target, ckpt = (str(tmp_path / p) for p in ("src", "tgt", "ckpt"))
    for part in range(2):
        orders.where(F.col("order_id") % 2 == part).write.mode("append").parquet(source)
        periodic_refresh.refresh_from_source(spark, source, orders.schema, target, ckpt)
    assert_same_rows(periodic_refresh.refreshed_rows(spark, target, orders.schema), [tuple(r) for r in orders.collect()])
    assert periodic_refresh.trigger_interval("hourly") == "1 hour"
    assert periodic_refresh.trigger_interval() == "30 minutes"


def test_changed_files_replace_their_rows(spark, tmp_path):
    root, target, manifest = (str(tmp_path / p) for p in ("files", "target", "manifest"))
    _write(root, "x/a.csv", "RecordId,Name,Notes\n1,a,\n", dt.datetime(2020, 1, 1))
    _write(root, "b.csv", "RecordId,Name,Notes\n5,e,\n", dt.datetime(2020, 1, 1))
    changed_files.reload_changed_files(spark, root, COLS, target, manifest)
    _write(root, "x/a.csv", "RecordId,Name,Notes\n1,a,\n2,b,\n", dt.datetime(2020, 1, 2))
    got = changed_files.reload_changed_files(spark, root, COLS, target, manifest)
    assert sorted(tuple(r) for r in got.collect()) == [("b.csv", "5", "e", None), ("x/a.csv", "1", "a", None),
                                                       ("x/a.csv", "2", "b", None)]
    again = changed_files.reload_changed_files(spark, root, COLS, target, manifest)
    assert again.count() == 3


def test_emptied_files_lose_their_rows(spark, tmp_path):
    root, target, manifest = (str(tmp_path / d) for d in ("in", "out", "manifest"))
    (tmp_path / "in").mkdir()
    files = {name: tmp_path / "in" / name for name in ("a b%20ü+1.csv", "header.csv", "zero.csv")}
    for path in files.values():
        path.write_text(",".join(COLS) + "\n" + ",".join("1" for _ in COLS) + "\n", encoding="utf-8")
    first = changed_files.reload_changed_files(spark, root, COLS, target, manifest)
    assert sorted(r.file_path for r in first.collect()) == sorted(files)
    files["header.csv"].write_text(",".join(COLS) + "\n", encoding="utf-8")
    files["zero.csv"].write_text("", encoding="utf-8")
    second = changed_files.reload_changed_files(spark, root, COLS, target, manifest)
    assert [r.file_path for r in second.collect()] == ["a b%20ü+1.csv"]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_fare_stream_equals_batch_after_restart(spark, tmp_path, sf_dir):
    trips = read_table(spark, sf_dir, "trips")
    source, target, ckpt = (str(tmp_path / p) for p in ("src", "tgt", "ckpt"))
    for part in range(3):
        trips.where(F.pmod(F.col("trip_id"), F.lit(3)) == part).write.mode("append").parquet(source)
        trip_stream.run_fare_by_vendor(spark, source, trips.schema, target, ckpt)
    expected = trip_ops.fare_by_vendor(trip_ops.clean_trips(trips))
    assert_same_rows(spark.read.parquet(target), [tuple(r) for r in expected.collect()])


def test_timer_mode_refresh_picks_up_arrivals(spark, tmp_path, sf_dir):
    orders = read_table(spark, sf_dir, "shop_orders")
    source, target, ckpt = (str(tmp_path / p) for p in ("src", "tgt", "ckpt"))
    orders.where(F.col("order_id") % 2 == 0).write.mode("append").parquet(source)
    query = periodic_refresh.refresh_from_source(spark, source, orders.schema, target, ckpt, once=False,
                                                 interval="1 second")
    try:
        query.processAllAvailable()
        orders.where(F.col("order_id") % 2 == 1).write.mode("append").parquet(source)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(periodic_refresh.refreshed_rows(spark, target, orders.schema), [tuple(r) for r in orders.collect()])


def test_failed_batch_is_replayed_once_after_restart(spark, tmp_path):
    import pytest
    from pyspark.errors import StreamingQueryException

    from tollgate.streaming.sinks import batch_writer

    watch, target, ckpt = (str(tmp_path / p) for p in ("watch", "target", "ckpt"))
    for i in range(3):
        _write(watch, f"d{i}/import_{i}.csv", f"RecordId,Name,Notes\n{i},n{i},\n{i},n{i},x\n")
    write = batch_writer(target)
    calls = []

    def flaky(batch, batch_id):
        write(batch, batch_id)
        calls.append(batch_id)
        if len(calls) == 1:
            raise RuntimeError("made-up failure after the batch was written, for the test")

    def start():
        stream = file_arrivals.csv_file_stream(spark, watch, COLS, files_per_batch=1)
        return (stream.writeStream.foreachBatch(flaky).option("checkpointLocation", ckpt)
                .trigger(availableNow=True).start())

    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    start().awaitTermination()
    got = sorted((tuple(r) for r in file_arrivals.ingested_rows(spark, target, COLS).collect()), key=repr)
    expected = [(str(i), f"n{i}", None) for i in range(3)] + [(str(i), f"n{i}", "x") for i in range(3)]
    assert got == sorted(expected, key=repr)
    assert calls[0] == calls[1]


def test_only_changed_files_are_opened_and_folders_stay_few(spark, tmp_path):
    root, target, manifest = (str(tmp_path / p) for p in ("files", "target", "manifest"))
    for i in range(40):
        _write(root, f"d{i % 3}/{i}.csv", f"RecordId,Name,Notes\n{i},n,\n", dt.datetime(2020, 1, 1))
    changed_files.reload_changed_files(spark, root, COLS, target, manifest, buckets=4)
    # An unreadable old file shows that it is not opened again.
    old = os.path.join(root, "d0/0.csv")
    stamp = os.stat(old)
    with open(old, "r+", encoding="utf-8") as fh:
        fh.write("RecordId,Name,Notes\n9")
    os.utime(old, (stamp.st_atime, stamp.st_mtime))
    _write(root, "d1/1.csv", "RecordId,Name,Notes\n100,m,\n", dt.datetime(2020, 1, 2))
    os.remove(os.path.join(root, "d2/2.csv"))
    got = changed_files.reload_changed_files(spark, root, COLS, target, manifest, buckets=4)
    assert sorted(int(r.RecordId) for r in got.collect()) == [0, *range(3, 40), 100]
    assert len([d for d in os.listdir(target) if d.startswith(changed_files.BUCKET)]) <= 4

    one = spark.createDataFrame([("d1/1.csv",)], "file_path string")
    chosen = changed_files.read_chosen_files(spark, root, one, COLS, "*.csv")
    assert [r.RecordId for r in chosen.collect()] == ["100"] and _files_read(chosen) == 1


def _files_read(df) -> int:
    """How many CSV files the scan of a collected DataFrame opened."""
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    leaves, found = [plan], []
    while leaves:
        node = leaves.pop()
        if "CSV" in node.simpleString(100) and node.metrics().contains("numFiles"):
            found.append(node.metrics().apply("numFiles").value())
        stage = node.getClass().getSimpleName().endswith("QueryStageExec")
        children = node.children()
        leaves += [node.plan()] if stage else [children.apply(i) for i in range(children.size())]
    return sum(found)
