"""Landing-zone routing and loads, incremental loads, retried imports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest

from tollgate.plans import imports, landing_zone
from tollgate.sources.landing import list_files, route_files


def _write(root, rel, text, when=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if when is not None:
        stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


CUST = "CustomerID,CustomerName,Email,Phone,City,Country,Status\n"
MC = "MasterID,ChildID,ChildName,Quantity,UnitPrice\n"
ECOM = "OrderID,CustomerID,OrderDate,ShipDate,Status,Amount,Currency\n"


@pytest.fixture()
def landing(tmp_path_factory):
    # made-up customer, order and product rows for the test
    root = str(tmp_path_factory.mktemp("landing"))
    day = dt.datetime(2020, 1, 20)
    _write(root, "z/cust/CUST_MSTR_20200108.csv", CUST + "1,A,a@x,1,C,K,active\n", day)
    _write(root, "z/cust/CUST_MSTR_20200115.csv", CUST + "2,B,b@x,2,C,K,Active \n3,C,c@x,,C,K,\n\n", day)
    _write(root, "z/cust/CUST_MSTR_20200230.csv", CUST + "9,Bad,bad@x,,C,K,active\n", day)
    _write(root, "z/cust/cust_mstr_20200120.csv", CUST + "8,Lower,l@x,,C,K,active\n", day)
    _write(root, "z/cust/CUST_MSTR_20200110.csv.bak", CUST + "7,Bak,k@x,,C,K,active\n", day)
    _write(root, "z/mc/master_child_export-20200112.csv", MC + "1,2,kit,3,4.5\n", day)
    _write(root, "z/mc/master_child_export-20200128.csv", MC + "5,6,kit,,7.5\n8,9,kit,1,1\n", day)
    _write(root, "a/ecom/H_ECOM_ORDER.csv", ECOM + "1,2,d,d,S,1.0,USD\n", dt.datetime(2020, 1, 30))
    _write(root, "b/ecom/H_ECOM_ORDER.csv", ECOM + "3,4,d,d,S,2.0,usd\n5,6,d,d,S,-1,\n", dt.datetime(2020, 1, 31))
    _write(root, "b/ecom/H_ECOM_ORDER_old.csv", ECOM + "0,0,d,d,S,0,USD\n", dt.datetime(2020, 2, 1))
    return root


def test_routing_rules(spark, landing):
    routed = {r.file_path: r.target for r in route_files(list_files(spark, landing)).collect()}
    assert routed == {
        "z/cust/CUST_MSTR_20200108.csv": "CUST_MSTR", "z/cust/CUST_MSTR_20200115.csv": "CUST_MSTR",
        "z/cust/CUST_MSTR_20200230.csv": "CUST_MSTR", "z/cust/CUST_MSTR_20200110.csv.bak": "CUST_MSTR",
        "z/mc/master_child_export-20200112.csv": "master_child",
        "z/mc/master_child_export-20200128.csv": "master_child",
        "a/ecom/H_ECOM_ORDER.csv": "H_ECOM_Orders", "b/ecom/H_ECOM_ORDER.csv": "H_ECOM_Orders"}


def test_listing_carries_times_and_sizes(spark, landing):
    files = {r.file_path: r for r in list_files(spark, landing).collect()}
    assert files["a/ecom/H_ECOM_ORDER.csv"].modified_at == dt.datetime(2020, 1, 30)
    assert files["a/ecom/H_ECOM_ORDER.csv"].size == len(ECOM) + len("1,2,d,d,S,1.0,USD\n")


def test_file_dates_and_rejects(spark, landing):
    rows, rejects = landing_zone.load_dated_target(spark, landing, "CUST_MSTR")
    got = sorted((r.CustomerID, r.FileDate, r.Status) for r in rows.collect())
    assert got == [("1", "2020-01-08", "active"), ("2", "2020-01-15", "Active "), ("3", "2020-01-15", None)]
    assert {r.file_path for r in rejects.collect()} == {"z/cust/CUST_MSTR_20200230.csv",
                                                        "z/cust/CUST_MSTR_20200110.csv.bak"}
    mc, _ = landing_zone.load_dated_target(spark, landing, "master_child")
    assert sorted((r.MasterID, r.Quantity, r.DateKey) for r in mc.collect()) == [
        ("1", "3", "20200112"), ("5", None, "20200128"), ("8", "1", "20200128")]


def test_landing_zone_latest_file_wins(spark, landing, scratch):
    name = "lz_" + os.path.basename(tempfile.mkdtemp(dir=scratch)).replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    for target, layout in landing_zone.TARGETS.items():
        cols = ", ".join(f"`{c.split(' ')[0]}` string" for c in landing_zone.landed_schema(layout).split(", "))
        spark.sql(f"CREATE TABLE {name}.{target} ({cols}) USING parquet")
        spark.sql(f"INSERT INTO {name}.{target} SELECT {', '.join(['\"old\"'] * len(cols.split(', ')))}")
    status = {r.target: (r.file_path, r.row_count) for r in
              landing_zone.load_landing_zone(spark, landing, name).collect()}
    assert status == {"CUST_MSTR": ("z/cust/CUST_MSTR_20200115.csv", 2),
                      "master_child": ("z/mc/master_child_export-20200128.csv", 2),
                      "H_ECOM_Orders": ("b/ecom/H_ECOM_ORDER.csv", 2)}
    assert sorted(r.CustomerID for r in spark.table(f"{name}.CUST_MSTR").collect()) == ["2", "3"]
    assert sorted(r.OrderID for r in spark.table(f"{name}.H_ECOM_Orders").collect()) == ["3", "5"]


ORDER_SCHEMA = "order_id bigint, amount double, LastModifiedDate timestamp_ntz"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_import_conversions(spark):
    raw = spark.createDataFrame([
        ("1", "x" * 60, "1e3", "TRUE", "2020-01-02 03:04:05", "n"),
        ("2", "y", "12,5", "yes", "2020-02-30 00:00:00", None),
        ("z", None, "", "0", "", "n2"),
        ("4", "w", "-2.5", "false", None, None)], "RecordId string, Name string, Amount string, "
                                                  "IsActive string, CreatedAt string, Notes string")
    got = [tuple(r) for r in imports.convert_records(raw).collect()]
    assert got == [(1, "x" * 50, 1000.0, True, dt.datetime(2020, 1, 2, 3, 4, 5), "n"),
                   (2, "y", None, None, None, None),
                   (None, None, None, None, None, "n2"),
                   (4, "w", -2.5, False, None, None)]


def test_import_retries_then_leaves_each_record_once(spark, tmp_path):
    root = str(tmp_path / "tree")
    _write(root, "data/x/import_1.csv", "RecordId,Name,Amount,IsActive,CreatedAt,Notes\n1,a,1,true,,\n2,b,2,false,,\n")
    target = str(tmp_path / "ImportedData")

    def flaky(attempt):
        if attempt == 1:
            raise IOError("made-up transient failure for the test")

    got = imports.resilient_import(spark, root, target, interval_seconds=0.01, failure_wait_seconds=0.0,
                                   before_write=flaky)
    assert sorted(r.RecordId for r in got.collect()) == [1, 2]
    again = imports.resilient_import(spark, root, target, interval_seconds=0.01)
    assert sorted(r.RecordId for r in again.collect()) == [1, 2]


def test_retry_policy_gives_up(spark):
    waits = []
    calls = []

    def always_fails():
        calls.append(1)
        raise RuntimeError("made-up failure for the test")

    with pytest.raises(RuntimeError):
        imports.with_retries(always_fails, retries=3, interval_seconds=30, failure_wait_seconds=5, sleep=waits.append)
    assert len(calls) == 4 and waits == [30, 30, 30, 5]


def test_landing_names_with_glob_characters(spark, tmp_path):
    root = str(tmp_path / "zone")
    _write(root, "cust/CUST_MSTR_20200105.csv", CUST + "1,A,a@x,1,C,K,active\n")
    _write(root, "cust[old]/CUST_MSTR_20200106.csv", CUST + "2,B,b@x,1,C,K,active\n")
    rows, _ = landing_zone.load_dated_target(spark, root, "CUST_MSTR")
    assert sorted(r.CustomerID for r in rows.collect()) == ["1", "2"]


def test_listing_times_ignore_the_session_zone(spark, landing):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        files = {r.file_path: r.modified_at for r in list_files(spark, landing).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert files["a/ecom/H_ECOM_ORDER.csv"] == dt.datetime(2020, 1, 30)


def test_a_foreign_header_leaves_the_target_alone(spark, tmp_path):
    columns = landing_zone.TARGETS["CUST_MSTR"].columns
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "CUST_MSTR_20200101.csv").write_text("Status,City,Foo\nactive,Rome,1\n")
    spark.sql("CREATE DATABASE IF NOT EXISTS foreign_header")
    schema = landing_zone.landed_schema(landing_zone.TARGETS["CUST_MSTR"])
    kept = spark.createDataFrame([tuple("1" for _ in (*columns, "FileDate"))], schema)
    kept.write.mode("overwrite").saveAsTable("foreign_header.CUST_MSTR")
    status = landing_zone.load_landing_zone(spark, str(tmp_path / "in"), "foreign_header").collect()
    assert [(r.target, r.row_count) for r in status] == [("CUST_MSTR", None)]
    assert spark.table("foreign_header.CUST_MSTR").count() == 1


def test_import_times_ignore_the_session_zone(spark):
    import datetime as dt

    raw = spark.createDataFrame([("1", "n", "1", "true", t, "") for t in ("2020-03-08 02:30:00", "2020-02-30 00:00:00", "x")],
                                "RecordId string, Name string, Amount string, IsActive string, CreatedAt string, Notes string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.CreatedAt for r in imports.convert_records(raw).collect()] == [dt.datetime(2020, 3, 8, 2, 30), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_jobs_over_their_time_limit_are_cancelled(spark):
    from tollgate.plans.imports import time_limit

    started = time.monotonic()
    with pytest.raises(Exception, match="(?i)cancel"), time_limit(spark, 1):
        spark.range(1).selectExpr("reflect('java.lang.Thread', 'sleep', 10000L)").collect()
    assert time.monotonic() - started < 8
    with time_limit(spark, 60):
        assert spark.range(3).count() == 3
