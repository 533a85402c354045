"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "matches", "transactions", "accounts", "text_lines", "word_pairs", "stream_lines",
    "topic_records", "users", "products", "product_sales", "employees", "departments",
]

_connections = {}


def duck(root: str):
    if root not in _connections:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(root, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _connections[root] = con
    return _connections[root]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(root: str, sql: str):
    return [tuple(norm(x) for x in r) for r in duck(root).execute(sql).fetchall()]


def key(row):
    return tuple((x is None, repr(type(x).__name__), repr(x)) for x in row)


def assert_same(df, root: str, sql: str, ordered: bool = False):
    got = spark_rows(df)
    want = duck_rows(root, sql)
    if not ordered:
        got = sorted(got, key=key)
        want = sorted(want, key=key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
