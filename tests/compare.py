"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same extracts."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_VIEWS = [
    "shoppers", "products", "inventory", "shop_orders", "payments", "shipments",
    "clickstream", "audit_events", "step_log", "churn_snapshots",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_VIEWS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df, digits: int = 17):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, digits: int = 17):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, digits: int = 17, allow_empty: bool = False):
    """Same column names and the same multiset of rows (floats to ``digits`` significant digits, exact by default)."""
    got_cols = df.columns
    want_cols = [d[0] for d in con.execute(sql).description]
    assert got_cols == want_cols, f"columns differ:\n{got_cols}\n{want_cols}"
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert allow_empty or len(got) > 0, "empty result"
    for a, b in zip(got, want):
        assert a == b, f"first differing row:\nspark: {a}\nsql:   {b}"
