"""Multiset comparison of Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["employee_data", "landing_objects", "file_ledger", "topic_messages", "target_items", "cursor_log", "commit_log"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[i]) for i in range(len(columns))) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duck(data_dir, sql)
    got_df = spark_df.select(*cols)
    got = rows_of(got_df.collect(), cols)
    exp = rows_of(expected, cols)
    if got != exp:
        missing = list((exp - got).elements())[:5]
        extra = list((got - exp).elements())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(exp.values())} expected\n"
                             f"missing: {missing}\nextra: {extra}")
