"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = [
    "users", "interventions", "intervention_changes", "change_messages", "recommendation_requests",
    "job_commands", "status_commands", "user_commands", "job_imports", "user_imports",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("list", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple(repr(x) for x in row)


def _close(a, b, tol):
    if a[0] == "num" and b[0] == "num":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, con, sql: str, tol: float = 1e-9, ordered: bool = False):
    """Rows of ``spark_df`` equal the SQL result as multisets (or in order), column by column."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cur = con.execute(sql)
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    cols = [d[0] for d in cur.description]
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row differs:\n spark {g}\n duckdb {w}"
