"""Compare a Spark result with the rows of a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from biotables.session import TABLE_NAMES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.6g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-5, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same(df, sql: str, base_dir: str):
    cols, expected = duck_rows(sql, base_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    if len(got) == len(exp) and all(_close(a, b) for a, b in zip(got, exp)):
        return
    if got != exp:
        gs, es = set(got), set(exp)
        missing = [r for r in exp if r not in gs][:5]
        extra = [r for r in got if r not in es][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}"
        )
