"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("opdb_feed", "web_events", "catalog_snapshots", "fx_rates", "checkouts")


def duckdb_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(raw_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("i", v)
    return (type(v).__name__, v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, ordered=False):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a = [tuple(_norm(v) for v in r) for r in spark_rows] if ordered else normalized(spark_rows)
    b = [tuple(_norm(v) for v in r) for r in duck_rows] if ordered else normalized(duck_rows)
    for x, y in zip(a, b):
        assert x == y, (x, y)
