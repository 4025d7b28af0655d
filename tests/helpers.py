"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import json
from collections import Counter

import duckdb

TABLES = ["readings", "sensor_lines", "sensor_messages", "logins", "student_snapshot", "change_events", "name_messages"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(actual: Counter, expected: Counter):
    if actual != expected:
        extra = list((actual - expected).items())[:5]
        missing = list((expected - actual).items())[:5]
        raise AssertionError(f"unexpected rows {extra}; missing rows {missing}")


def parsed(text):
    return None if text is None else json.loads(text)
