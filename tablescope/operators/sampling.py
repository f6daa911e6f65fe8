"""Samples of a table: first rows by key, repeatable random, evenly spaced, Bernoulli.

* ``sample_top``: ``orderBy(key).limit(n)`` plans a TakeOrderedAndProject: every task
  keeps an n-row heap, nothing is sorted whole.
* ``sample_random``: the same top-n over a seeded 64-bit hash of the key, so exactly
  n rows come back, the same seed gives the same rows, and no full sort is needed.
* ``sample_modulo``: rows numbered 1..N in key order, every stride-th kept. For a unique
  numeric key the kept keys are selected by rank without sorting the column; otherwise
  only the key columns are sorted and numbered (see ``numbering``). The at most n kept
  keys are joined back to the table.
* ``sample_tablesample``: each row kept with probability n/N, at most n returned; an
  empty draw falls back to the first n rows in the order of all columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.shaping import cut_flag
from tablescope.operators.numbering import with_positions
from tablescope.operators.profile import ColumnNotFoundError
from tablescope.operators.ranks import values_at_ranks

# Sample size bounds and default.
SAMPLE_MIN = 1
SAMPLE_MAX = 1000
SAMPLE_DEFAULT = 5


def check_sample_size(n: int) -> int:
    if not (SAMPLE_MIN <= n <= SAMPLE_MAX):
        raise ValueError(f"sample size must be between {SAMPLE_MIN} and {SAMPLE_MAX}, got {n}")
    return n


def _cols(names) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def sortable_columns(df: DataFrame) -> list[str]:
    """Columns usable as sort keys (maps cannot be ordered)."""
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]


def sample_top(df: DataFrame, n: int = SAMPLE_DEFAULT, order_by=None) -> DataFrame:
    """The first n rows in ``order_by`` order (all columns when not given)."""
    check_sample_size(n)
    keys = list(order_by) if order_by else sortable_columns(df)
    return df.orderBy(*_cols(keys)).limit(n)


def sample_random(df: DataFrame, n: int, seed: int, key=None) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a seeded hash of ``key`` (all columns by default).

    Ties in the hash fall back to the key itself, so the draw is repeatable.
    """
    check_sample_size(n)
    keys = list(key) if key else sortable_columns(df)
    score = F.xxhash64(F.lit(int(seed)), *_cols(keys))
    return df.orderBy(score, *_cols(keys)).limit(n)


def sample_modulo(df: DataFrame, n: int, key, key_is_unique: bool = True) -> DataFrame:
    """Evenly spaced rows: number rows 1..N by ``key``, keep multiples of max(N div n, 1), first n.

    Adds ``row_number`` (bigint) in front of the table's columns. For a unique numeric
    key the kept keys are found by rank selection without sorting the column (``ranks``); of
    other keys, only the key is sorted and numbered. The kept keys (at most n, so the broadcast is bounded)
    are joined back to the table. A key that is not unique sorts whole rows, all
    columns breaking ties.
    """
    check_sample_size(n)
    keys = list(key)
    total = df.count()
    stride = max(total // n, 1)
    keep = (F.col("row_number") % stride == 0) & (F.col("row_number") <= n * stride)
    if key_is_unique:
        if len(keys) == 1 and isinstance(df.schema[keys[0]].dataType, T.NumericType):
            one = F.lit(0).alias("g")
            wanted = df.sparkSession.range(1, min(n, total // stride) + 1).select(one, (F.col("id") * stride - 1).alias("r"))
            found = values_at_ranks(df.select(one, F.col(f"`{keys[0]}`").alias("v")).where("v IS NOT NULL"), wanted)
            numbered = found.select((F.col("r") + 1).alias("row_number"), F.col("v").alias(keys[0]))
        else:
            numbered = with_positions(df.select(*_cols(keys)), _cols(keys), "row_number").where(keep)
        rows = df.join(F.broadcast(numbered), keys)
    else:
        order = _cols(keys) + _cols([c for c in sortable_columns(df) if c not in keys])
        rows = with_positions(df, order, "row_number").where(keep)
    return rows.select("row_number", *_cols(df.columns))


def sample_tablesample(df: DataFrame, n: int, seed: int = 42) -> tuple[DataFrame, str]:
    """About n rows by a Bernoulli draw with p = n / N; returns (rows, method).

    Rows keep all columns; a duplicated row can appear at most as often as it occurs.
    An empty draw from a non-empty table falls back to the first n rows by all columns
    and reports method 'top'.
    """
    check_sample_size(n)
    total = df.count()
    if total == 0:
        return df.limit(0), "tablesample"
    fraction = min(1.0, n / total)
    drawn = df.sample(withReplacement=False, fraction=fraction, seed=seed).limit(n)
    if drawn.isEmpty():
        return sample_top(df, n), "top"
    return drawn, "tablesample"


def resolve_columns(df: DataFrame, requested, table: str = "") -> list[str]:
    """Map requested names to the table's own spelling, ignoring case, keeping request order."""
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    missing = [r for r in requested if r.lower() not in by_lower]
    if missing:
        raise ColumnNotFoundError(table, missing)
    return [by_lower[r.lower()] for r in requested]


def sample_projection(df: DataFrame, requested, n: int, order_by, table: str = "") -> DataFrame:
    """Top-n sample of the requested columns, named as in the table, in request order."""
    names = resolve_columns(df, requested, table)
    order = resolve_columns(df, order_by, table)
    return sample_top(df, n, order).select(*_cols(names))


def truncated_column_names(rows: DataFrame, limit: int) -> Column:
    """Aggregate: array of the columns (in column order) with at least one value shaping cuts."""
    flags = []
    for f in rows.schema.fields:
        flag = cut_flag(F.col(f"`{f.name}`"), f.dataType, limit)
        if flag is not None:
            flags.append(F.when(F.coalesce(F.bool_or(flag), F.lit(False)), F.lit(f.name)))
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def sample_summary(rows: DataFrame, method: str, limit: int) -> DataFrame:
    """One row: method, rows_returned, truncated_columns of an already drawn sample."""
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_returned"),
        truncated_column_names(rows, limit).alias("truncated_columns"),
    ).select(F.lit(method).alias("method"), "rows_returned", "truncated_columns")
