"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()[:10]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return cols, [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql, cols, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i], digits) for i in idx) for r in data]


def assert_same(df, con, sql, digits=6):
    cols, got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, cols, digits)
    cg, cw = Counter(got), Counter(want)
    only_got = list((cg - cw).elements())[:5]
    only_want = list((cw - cg).elements())[:5]
    assert not only_got and not only_want, (
        f"{len(got)} vs {len(want)} rows; columns {cols}\nonly spark: {only_got}\nonly sql: {only_want}")
    return len(got)
