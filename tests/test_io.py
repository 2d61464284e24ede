"""Sources and sinks: exact round trips, CSV parsing rules and table replacement."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tollgate.sources import csv as csv_source
from tollgate.sources.tables import describe_columns, truncate_and_load, write_external_table
from tollgate.tables import read_table


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_trip_csv_bad_cells_extra_and_short_lines(spark):
    root = tempfile.mkdtemp(prefix="tripcsv-")
    header = ",".join(f.name for f in csv_source.TRIP_SCHEMA.fields)
    good = "2,2020-01-15 08:19:04,2020-01-15 08:25:05,1,0.78,1,N,2,254,1,6.5,3.0,0.5,0.71,0.0,0.3,13.51"
    _write(root, "2020/01/a.csv", "\n".join([
        header, good, good + ",extra", "1,2020-01-16 10:00:00,,N/A,abc",
        '1,2020-01-17 10:00:00,2020-01-17 10:10:00,1,"1,5",1,N,3,4,2,5.0,0,0.5,0,0,0.3,6.8', "", ""]) + "\n")
    _write(root, "2020/01/notes.txt", "not,a,trip\n")
    df = csv_source.read_trip_csv(spark, root)
    rows = df.collect()
    assert len(rows) == 4
    assert rows[0].total_amount == 13.51 and rows[1].total_amount == 13.51
    short = [r for r in rows if r.tpep_dropoff_datetime is None][0]
    assert short.passenger_count is None and short.trip_distance is None and short.total_amount is None
    quoted = [r for r in rows if r.PULocationID == 3][0]
    assert quoted.trip_distance is None and quoted.fare_amount == 5.0


def test_csv_tree_keeps_text_and_unescapes(spark):
    # made-up records for the test
    root = tempfile.mkdtemp(prefix="tree-")
    cols = ("RecordId", "Name", "Notes")
    _write(root, "data/a/b/import_1.csv", 'RecordId,Name,Notes\n1, Spaced ,"said \\"hi\\", then left"\n2,,x\n')
    _write(root, "data/import_2.csv", "RecordId,Name,Notes\n3,Zoë,\n")
    _write(root, "data/readme.txt", "not a data file\n")
    got = sorted(_rows(csv_source.read_csv_tree(spark, root, cols)), key=repr)
    assert got == sorted([("1", " Spaced ", 'said "hi", then left'), ("2", None, "x"), ("3", "Zoë", None)], key=repr)


def test_inferred_csv_types(spark):
    root = tempfile.mkdtemp(prefix="infer-")
    _write(root, "x.csv", "a,b,c\n1,2.5,hello\n2,3,world\n")
    df = csv_source.read_csv_inferred(spark, root)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]


def test_external_table_replaced_on_rerun(spark, sf_dir):
    trips = read_table(spark, sf_dir, "trips")
    path = tempfile.mkdtemp(prefix="ext-")
    write_external_table(trips, "ext_trips_test", path)
    back = write_external_table(trips, "ext_trips_test", path)
    assert back.count() == trips.count()
    location = spark.sql("DESCRIBE TABLE EXTENDED ext_trips_test").where("col_name = 'Location'").collect()[0]
    assert location.data_type.rstrip("/").endswith(path.rstrip("/"))
    cols = describe_columns(spark, "ext_trips_test").collect()
    assert [c.col_name for c in cols] == trips.columns and cols[0].data_type == "bigint"


def test_truncate_and_load_keeps_definition(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS tl_test LOCATION '{scratch}/tl_test'")
    spark.sql("CREATE TABLE IF NOT EXISTS tl_test.orders (OrderID string, Amount string) USING parquet "
              "TBLPROPERTIES ('kept' = 'yes')")
    spark.createDataFrame([("old", "1")], "OrderID string, Amount string").write.insertInto("tl_test.orders")
    fresh = spark.createDataFrame([("9", "new"), ("8", "newer")], "Amount string, OrderID string")
    back = truncate_and_load(fresh, "tl_test.orders")
    assert sorted(_rows(back)) == [("new", "9"), ("newer", "8")]
    props = dict((r.key, r.value) for r in spark.sql("SHOW TBLPROPERTIES tl_test.orders").collect())
    assert props.get("kept") == "yes"


def test_sql_over_view(spark, sf_dir, check_sql):
    from tollgate.operators.trips_sql import RATE_REVENUE_SQL
    from tollgate.plans.table_jobs import sql_over_view

    check_sql(sql_over_view(spark, sf_dir), RATE_REVENUE_SQL, sf_dir)
    top = sql_over_view(spark, sf_dir, "SELECT VendorID, count(*) AS n FROM taxi_data GROUP BY VendorID")
    assert sum(r.n for r in top.collect()) == spark.table("taxi_data").count()


def test_date_partitioned_publish_prunes(spark, sf_dir, tmp_path):
    from tests.compare import plan_text
    from tollgate.plans.trip_analysis import publish_trips

    result = publish_trips(read_table(spark, sf_dir, "trips"), "trips_by_date", str(tmp_path / "t"),
                           partition_by_date=True)
    day = result.trips.where(F.col("pickup_date") == F.lit("2020-01-15").cast("date"))
    plan = plan_text(day)
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "2020-01-15" in plan.split("PartitionFilters")[1]
    reports = str(tmp_path / "reports")
    plain = publish_trips(read_table(spark, sf_dir, "trips"), "trips_plain", str(tmp_path / "p"), report_dir=reports).trips
    assert spark.read.parquet(f"{reports}/quality").first().total_records == plain.count()
    assert {r.col_name for r in spark.read.parquet(f"{reports}/columns").collect()} == set(plain.columns)
    storage = {r.property: r.value for r in spark.read.parquet(f"{reports}/storage").collect()}
    assert storage["Provider"] == "parquet" and storage["Location"].endswith("/p")
    assert day.count() == plain.where(F.to_date("tpep_pickup_datetime") == F.lit("2020-01-15").cast("date")).count()
