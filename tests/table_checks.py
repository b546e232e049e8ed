"""Test tables and DuckDB comparisons, shared by the test files."""

from __future__ import annotations

import math
import os

import duckdb

from ledgerlens.sources.tables import SCHEMAS


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(v):
    v = _norm(v)
    return round(v, 9) if isinstance(v, float) else v


def assert_same_rows(spark_df, con, sql, key, tol=1e-9, columns=None):
    """Compare a Spark result with DuckDB SQL by key, column by column, with float tolerance."""
    columns = columns or spark_df.columns
    got = {tuple(r[k] for k in key): r for r in (row.asDict() for row in spark_df.select(*columns).collect())}
    rel = con.sql(sql)
    names = rel.columns
    want = {}
    for tup in rel.fetchall():
        row = dict(zip(names, tup))
        want[tuple(_key(row[k]) for k in key)] = row
    got = {tuple(_key(x) for x in k): v for k, v in got.items()}
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = []
    for k, w in want.items():
        g = got.get(k)
        assert g is not None, f"missing key {k}"
        for c in columns:
            if not _close(_norm(g[c]), _norm(w[c]), tol):
                bad.append((k, c, g[c], w[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
