"""Order-insensitive comparison of a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("txn_log", "log_lines", "score_requests", "known_accounts")


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    cols, expected = duck_rows(sql, data_dir)
    assert list(df.columns) == list(cols)
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=repr)
    want = sorted((_norm(r) for r in expected), key=repr)
    assert len(got) == len(want)
    assert got == want
