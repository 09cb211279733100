"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck(data_dir: str, sql: str, tables=("declarations", "importers", "exporters", "commodities",
                                          "routes", "customs_posts", "csv_uploads", "control_findings")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def same(a, b, rel=1e-9):
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, key_count=None):
    """Compare two row lists as multisets (sorted by their text form)."""
    def key(r):
        return tuple("" if v is None else str(norm(v)) for v in r)

    s = sorted((tuple(r) for r in spark_rows), key=key)
    d = sorted((tuple(r) for r in duck_rows), key=key)
    assert len(s) == len(d), f"row counts differ: {len(s)} vs {len(d)}"
    for rs, rd in zip(s, d):
        assert all(same(x, y) for x, y in zip(rs, rd)), f"{rs} != {rd}"
