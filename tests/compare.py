"""Comparison of a job's result with SQL over the same tables."""

from __future__ import annotations

import math


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in ("campaigns", "fx_rates", "campaign_updates"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, keys: list[str], rel: float = 1e-9):
    """The Spark result equals the DuckDB result, row for row by ``keys``."""
    cols = spark_df.columns
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    rel_ = duck(data_dir).sql(sql)
    want = [tuple(_norm(x) for x in r) for r in rel_.fetchall()]
    assert [c.lower() for c in rel_.columns] == [c.lower() for c in cols], (rel_.columns, cols)
    idx = [cols.index(k) for k in keys]
    key = lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx))
    got_m = {key(r): r for r in got}
    want_m = {key(r): r for r in want}
    assert len(got_m) == len(got), "duplicate keys in result"
    assert set(got_m) == set(want_m), (sorted(set(got_m) ^ set(want_m))[:10])
    bad = [(k, got_m[k], want_m[k]) for k in got_m
           if not all(_close(a, b, rel) for a, b in zip(got_m[k], want_m[k]))]
    assert not bad, bad[:5]
