"""Comparison helpers: Spark results against DuckDB reference SQL or plain rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, cols=None):
    cols = cols or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def as_multiset(rows):
    out = {}
    for r in rows:
        out[r] = out.get(r, 0) + 1
    return out


def assert_same_rows(spark_df, con, sql, cols=None):
    cols = cols or spark_df.columns
    got = as_multiset(rows_of_spark(spark_df, cols))
    want = as_multiset(rows_of_duck(con, sql, cols))
    missing = {k: v for k, v in want.items() if got.get(k) != v}
    extra = {k: v for k, v in got.items() if want.get(k) != v}
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_for(root: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
