"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
import re

import duckdb


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            if re.search(rf"\b{name}\b", sql):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if abs(v) < 10 ** -digits else float(f"{v:.{digits + 3}g}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same(df, sql: str, tables_dir: str, digits: int = 6):
    cols, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r) for r in df.select(*cols).collect()]
    e, g = normalized(expected, digits), normalized(got, digits)
    assert len(e) == len(g), f"row count {len(g)} != expected {len(e)}"
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
