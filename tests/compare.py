"""Helpers to compare a Spark result with DuckDB reference SQL as multisets."""

import datetime as dt
import math
import os

import duckdb

from sftprep.plans import sql as reference_sql

TABLES = ("instruction_records", "record_files", "generations", "token_vocab", "embeddings")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR, such as 'sf0.01' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, text):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(text).fetchall()), key=_key)


def assert_same(df, name: str, root: str):
    """The Spark frame equals the named reference SQL over the tables in ``root``."""
    con = duck(root)
    text = reference_sql.load(name)
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({text}) q LIMIT 0").description]
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of_spark(df)
    want = rows_of_sql(con, text)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{name}: {a!r:.300} != {b!r:.300}"
