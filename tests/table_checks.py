"""Comparison of a DataFrame with rows from DuckDB, whatever their order."""

from __future__ import annotations

import datetime
import math
import os


def _norm(v, digits):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}g}")
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def duck_rows(tables: str, sql: str, digits=6):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')")
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v, digits) for v in r) for r in res), key=repr)


def assert_same_rows(df, tables, sql, digits=6):
    got = rows_of(df, digits)
    want = duck_rows(tables, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
