"""Run reference SQL in DuckDB over a data folder and compare with a DataFrame."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ["reviews", "reviewers", "businesses", "tag_keywords", "user_factors",
          "item_factors", "rec_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                import datetime as _dt
                v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        except Exception:
            pass
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, digits=9):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x, digits) for x in r))
    return out


def rows_of_duck(con, sql, digits=9):
    res = con.execute(sql)
    out = []
    for r in res.fetchall():
        out.append(tuple(_norm(x, digits) for x in r))
    return out, [d[0] for d in res.description]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, con, sql, digits=9):
    got = rows_of_spark(df, digits)
    want, cols = rows_of_duck(con, sql, digits)
    assert list(df.columns) == cols, (df.columns, cols)
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    assert len(got_s) == len(want_s), (len(got_s), len(want_s))
    for g, w in zip(got_s, want_s):
        assert g == w, (g, w)
