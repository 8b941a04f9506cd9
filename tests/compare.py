"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from rollcall.schemas import TABLE_NAMES


def duckdb_over(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*TABLE_NAMES, "portal_requests"]:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same(df, con, sql):
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    got_sorted = sorted(got, key=lambda r: tuple(map(str, r)))
    exp_sorted = sorted(expected, key=lambda r: tuple(map(str, r)))
    for a, b in zip(got_sorted, exp_sorted):
        assert a == b, f"row differs:\n spark {a}\n duck  {b}"
