"""Checks, histories and loads of landed files, on invented lines and on whole tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tollgate.functions.cells import split_cells
from tollgate.plans import landed_records, landed_records_sql, table_jobs
from tollgate.plans.trip_files import load_trip_files
from tollgate.session import work_folder
from tollgate.sources.csv import TRIP_SCHEMA

CUSTOMERS = "CustomerID,CustomerName,Email,Phone,City,Country,Status"
ORDERS = "OrderID,CustomerID,OrderDate,ShipDate,Status,Amount,Currency"


def landed(spark, files):
    """Files given as {path: (day of January on which it was modified, lines)}, in random order."""
    rows = [(path, n, line, dt.datetime(2020, 1, day)) for path, (day, lines) in files.items()
            for n, line in enumerate(lines, 1)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "file_path string, line_number int, line string, modified_at timestamp_ntz")


@pytest.mark.parametrize("job, sql", [
    (table_jobs.validate_landing_files, landed_records_sql.VALIDATE_LANDING_FILES_SQL),
    (table_jobs.customer_history, landed_records_sql.CUSTOMER_HISTORY_SQL),
    (table_jobs.orders_with_customer_as_of, landed_records_sql.ORDERS_WITH_CUSTOMER_AS_OF_SQL),
    (table_jobs.load_trip_files, landed_records_sql.LOAD_TRIP_FILES_SQL)])
def test_whole_tables_match_sql(spark, sf_dir, check_sql, job, sql):
    check_sql(job(spark, sf_dir), sql, sf_dir)


def test_commas_split_cells_only_outside_quotes(spark):
    lines = {"": [""], ",": ["", ""], 'a,"b,c",d': ["a", "b,c", "d"], r'"a\",b",c': ['a",b', "c"], '"a""b,c",d': ['a""b,c', "d"],
             '"open,end': ['"open,end'], '"': ['"'], ' "a" ,b': [' "a" ', "b"], '""': [""], r'"a\\",b': ["a\\", "b"],
             '"' + "x," * 5000 + '",y': ["x," * 5000, "y"]}
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.cells for r in table.select("line", split_cells(F.col("line")).alias("cells")).collect()} == lines


def test_the_first_problem_of_each_file(spark):
    files = {
        "a/CUST_MSTR_20200101.csv": (1, [CUSTOMERS, '1,"Doe, J",,,,,', "", "2,b,,,,,x"]),
        "a/CUST_MSTR_20200230.csv": (1, ["other", "1"]),
        "a/CUST_MSTR_20200102.csv": (1, [CUSTOMERS.lower(), "1,2"]),
        "a/master_child_export-20200101.csv": (1, ['"MasterID",ChildID,ChildName,Quantity,UnitPrice', "1,2,3,4,5", "1,2,3,4"]),
        "a/H_ECOM_ORDER.csv": (1, [ORDERS]), "a/other.csv": (1, ["x"]),
    }
    assert {tuple(r) for r in landed_records.validate_landing_files(landed(spark, files)).collect()} == {
        ("a/CUST_MSTR_20200101.csv", "CUST_MSTR", 2, None), ("a/CUST_MSTR_20200230.csv", "CUST_MSTR", 1, "date"),
        ("a/CUST_MSTR_20200102.csv", "CUST_MSTR", 1, "header"),
        ("a/master_child_export-20200101.csv", "master_child", 2, "width"), ("a/H_ECOM_ORDER.csv", "H_ECOM_Orders", 0, None)}


# Customer 1 changes city and moves back; 2 is missing from the second file; of two records the later modified file's counts.
HISTORY = {
    "CUST_MSTR_20200101.csv": (5, [CUSTOMERS, "1,Ann,,,Rome,IT,ok", "2,Bob,,,Oslo,NO,ok", ",Nobody,,,,,"]),
    "CUST_MSTR_20200103.csv": (5, [CUSTOMERS, "1,Ann,,,Bari,IT,ok", "1,Ann,,,Pisa,IT,ok"]),
    "x/CUST_MSTR_20200103.csv": (4, [CUSTOMERS, "1,Ann,,,Genoa,IT,ok"]),
    "CUST_MSTR_20200105.csv": (1, [CUSTOMERS, "1,Ann,,,Rome,IT,ok", "2,Bob,,,Oslo,NO,ok"]),
}


def test_versions_of_a_customer(spark):
    found = landed_records.customer_history(landed(spark, HISTORY)).select("CustomerID", "City", "valid_from", "valid_to")
    assert {tuple(r) for r in found.collect()} == {
        ("1", "Rome", "2020-01-01", "2020-01-03"), ("1", "Pisa", "2020-01-03", "2020-01-05"), ("1", "Rome", "2020-01-05", None),
        ("2", "Oslo", "2020-01-01", None)}


def test_orders_see_the_customer_of_their_date(spark):
    days = {"a": "2020-01-04 23:59:59", "b": "2020-01-05 00:00:00", "c": "2019-12-31 00:00:00", "d": "2020-02-30 00:00:00"}
    lines = [ORDERS, *(f"{o},1,{day},,,," for o, day in days.items()), "e,,2020-01-05 00:00:00,,,,", "e,,2020-01-05 00:00:00,,,,"]
    found = landed_records.orders_with_customer_as_of(landed(spark, HISTORY | {"H_ECOM_ORDER.csv": (1, lines)}))
    assert sorted((r.OrderID, r.City, r.CustomerStatus, r.FileDate) for r in found.collect()) == [
        ("a", "Pisa", "ok", "2020-01-03"), ("b", "Rome", "ok", "2020-01-05"), ("c", None, None, None), ("d", None, None, None),
        ("e", None, None, None), ("e", None, None, None)]


def test_malformed_trip_lines_are_set_aside(spark):
    good = "1,2020-01-01 00:00:00,,+2,1e1,1,N,,5,1,.5,1.,0,0,0,0,-3.25"
    bad = {good.replace("1e1", "1,5"): (18, ["PULocationID"]), good + ",": (18, []),
           good.replace("1e1", '"1,5"'): (17, ["trip_distance"]), "1,2020-01-01 00:00:00": (2, []),
           good.replace("01-01 00", "02-30 00").replace("+2", "3000000000"): (17, ["tpep_pickup_datetime", "passenger_count"]),
           good.replace("-3.25", " 3.25"): (17, ["total_amount"]), good.replace("-3.25", "NaN"): (17, ["total_amount"])}
    lines = landed(spark, {"t.csv": (1, ["header", good, *bad, " ", "", good.replace("N", '"1,5"')])})
    trips, quarantine = load_trip_files(lines, work_folder(spark, "trip-files-test"))
    first = next(r for r in trips.collect() if r.store_and_fwd_flag == "N")
    assert trips.schema == TRIP_SCHEMA and trips.count() == 2
    assert tuple(first) == (1, dt.datetime(2020, 1, 1), None, 2, 10.0, 1, "N", None, 5, 1, 0.5, 1.0, 0.0, 0.0, 0.0, 0.0, -3.25)
    assert {r.line: (r.cell_count, r.bad_columns) for r in quarantine.collect()} == bad
