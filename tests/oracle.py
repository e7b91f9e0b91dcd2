"""Compare a Spark result with reference SQL run in DuckDB over the same files."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TELEMETRY_TABLES = [
    "query_log", "queue_log", "scan_steps", "dist_steps", "bcast_steps", "step_report", "alerts",
    "plan_nodes", "plan_steps", "table_info", "blocks", "vacuum_summary", "metric_history",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TELEMETRY_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def assert_same(spark_df, sql: str, folder: str, ordered: bool = False) -> int:
    """Assert equal column names and equal rows (as multisets unless ``ordered``)."""
    got_names = spark_df.columns
    g = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want_names, w = duckdb_result(sql, folder)
    w = [tuple(_norm(x) for x in r) for r in w]
    assert list(got_names) == list(want_names), (got_names, want_names)
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
    return len(g)
