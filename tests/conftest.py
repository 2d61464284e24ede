"""Shared fixtures: one local Spark session, test-data folders and a DuckDB checker."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import assert_same_rows, duckdb_rows

TABLES = [
    "trips", "trip_surcharges", "landing_lines", "shop_users", "shop_orders", "shop_order_changes", "shop_products", "city", "country",
    "station", "hackers", "challenges", "difficulty", "submissions", "customer", "nation",
    "region", "orders", "lineitem", "part", "supplier", "events", "documents",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    candidate = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    inside = os.path.join(data_root, "odd")
    return inside if os.path.isdir(inside) else candidate


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tollgate-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    from tollgate.session import build_session, checkpoint_root

    session = build_session("local[4]", "tollgate-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}",
    })
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session, fallback=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def check_sql():
    """check_sql(spark_df, sql, data_dir): the DataFrame equals DuckDB's answer."""

    def _check(df, sql, data_dir, ordered=False, tables=TABLES):
        assert_same_rows(df, duckdb_rows(sql, data_dir, tables), ordered=ordered)

    return _check
