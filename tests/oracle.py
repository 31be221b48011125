"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_matches(df, data_dir: str, sql: str, key: list[str] | None = None, rel: float = 1e-9, abs_: float = 1e-9):
    """The Spark frame and the SQL result hold the same rows (same column order by name)."""
    cols, expected = duck_rows(data_dir, sql)
    got_cols = df.columns
    assert sorted(got_cols) == sorted(cols), (got_cols, cols)
    idx = [cols.index(c) for c in got_cols]
    expected = [tuple(r[i] for i in idx) for r in expected]
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    if key:
        kidx = [got_cols.index(k) for k in key]
        got.sort(key=lambda r: _sort_key([r[i] for i in kidx]))
        expected.sort(key=lambda r: _sort_key([r[i] for i in kidx]))
    else:
        got.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_same(a, b, rel, abs_) for a, b in zip(g, e)), (g, e)
