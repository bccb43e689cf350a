"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c.lower() for c in rel.columns]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, data_dir: str, sql: str, ordered: bool = False, rel_tol: float = 1e-6):
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, e)
            elif isinstance(b, float) and isinstance(a, int):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
