"""Compare a Spark result with the same result stated in DuckDB SQL over the same files."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import numpy as np


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "NaN" if isinstance(v, float) else "None"
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        return repr(round(float(v), 6) + 0.0)
    if isinstance(v, (np.integer,)):
        return repr(int(v))
    if hasattr(v, "asDict"):
        return _cell(v.asDict())
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_cell(x)}" for k, x in v.items()) + "}"
    if hasattr(v, "asDict"):
        return _cell(v.asDict())
    return repr(v)


def canonical(rows) -> list[tuple]:
    return sorted(tuple(_cell(v) for v in row) for row in rows)


def assert_same(spark_df, con, sql: str, columns=None):
    cols = columns or spark_df.columns
    got = canonical(tuple(r[c] for c in cols) for r in spark_df.collect())
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    exp = canonical(tuple(row[i] for i in idx) for row in rel.fetchall())
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    diffs = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"
