"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

RAW = ["song_records", "play_log", "session_log", "arrivals", "port_codes", "state_codes", "country_codes", "airport_codes"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if v != v:
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_sql(con, sql, drop=()):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    return [tuple(_norm(r[i]) for i in keep) for r in rel.fetchall()], [names[i] for i in keep]


def assert_same(df, con, sql, drop=()):
    got = rows_of_spark(df, drop)
    want, names = rows_of_sql(con, sql, drop)
    assert [c for c in df.columns if c not in drop] == names, (df.columns, names)
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        missing = list((cw - cg).elements())[:5]
        extra = list((cg - cw).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
