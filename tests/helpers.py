"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("vote_history", "vote_feed_lines", "resend_feed_lines", "load_runs", "vote_types",
                "dump_archives")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_bag(got: list[tuple], want: list[tuple]):
    g, w = Counter(got), Counter(want)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{len(missing)} missing e.g. {list(missing)[:3]}; {len(extra)} extra e.g. {list(extra)[:3]}")
