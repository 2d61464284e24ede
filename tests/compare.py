"""Row-set comparison between Spark results and DuckDB reference answers."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal


def _norm(value):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v).__name__), repr(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except TypeError:
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _sort_rows(rows):
    def key(row):
        out = []
        for v in row:
            if v is None:
                out.append((0, ""))
            elif isinstance(v, float):
                out.append((1, f"{round(v, 4):.4f}"))
            else:
                out.append((1, repr(v)))
        return out
    return sorted(rows, key=key)


def duckdb_rows(sql: str, data_dir: str, tables) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, expected: list[tuple], ordered: bool = False) -> None:
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if not ordered:
        got, expected = _sort_rows(got), _sort_rows(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"


def plan_text(df) -> str:
    """The formatted physical plan, untruncated."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
