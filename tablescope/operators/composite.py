"""Composite keys: the smallest sets of columns in which no two rows of a table agree.

The search goes by size. A set is worth a look only if every set with one column less still
repeats, so the sets that are found are minimal. A set whose columns have fewer combinations
than the table has rows must repeat; all others are checked on the data, those of all tables
and of one size in one job.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.types import is_scalar_key_type
from tablescope.operators.keys import column_facts, exact_uniqueness
from tablescope.operators.profile import column_refs

ColumnSet = tuple[str, tuple[str, ...]]  # a table and some of its columns
SCHEMA = "table_name string, key_columns string, column_count int"


def repeated_sets(tables: dict[str, DataFrame], sets: set[ColumnSet], slices: int = 64) -> set[ColumnSet]:
    """Those of the column sets in which two rows agree.

    Rows are compared by 128 bits of hash. The first pass looks at one slice of the hashes
    only: most sets repeat there already, which settles them, and only the others are
    grouped in full.
    """
    repeated: set[ColumnSet] = set()
    for part in (slices, 1):
        left = sorted(sets - repeated)
        pieces = []
        for table in sorted({t for t, _ in left}):
            hashes = [
                F.struct(F.lit(k).alias("k"), F.xxhash64(*quoted).alias("a"), F.xxhash64(F.lit(1), *quoted).alias("b"))
                for k, (t, names) in enumerate(left)
                if t == table
                for quoted in [[F.col(f"`{n}`") for n in names]]
            ]
            pieces.append(tables[table].select(F.inline(F.array(*hashes))))
        if pieces:
            rows = reduce(DataFrame.unionByName, pieces).where(F.pmod("a", F.lit(part)) == 0)
            twice = rows.groupBy("k", "a", "b").count().where("count > 1").select("k").distinct()
            repeated |= {left[r["k"]] for r in twice.collect()}  # at most one row per set
    return repeated


def composite_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every minimal key of two or more columns: table_name, key_columns (in table order), column_count.

    Columns of scalar types without a null take part. No listed key contains another one or a
    column that is a key by itself. An empty table, or one with an exact copy of a row, has none.
    """
    refs = [r for t, df in tables.items() for r in column_refs(t, df) if is_scalar_key_type(r.dtype)]
    facts = column_facts(tables, refs)
    refs = [r for r in refs if 0 < facts[r.table, r.name]["rows"] == facts[r.table, r.name]["non_null"]]
    if not refs:
        return spark.createDataFrame([], SCHEMA)
    rows = {r.table: facts[r.table, r.name]["rows"] for r in refs}
    distinct = {(r["table_name"], r["column_name"]): r["distinct_count"] for r in exact_uniqueness(tables, refs).collect()}
    columns = {t: tuple(r.name for r in refs if r.table == t and distinct[t, r.name] < rows[t]) for t in rows}
    together = {(t, names) for t, names in columns.items() if names}
    together -= repeated_sets(tables, together)

    keys: list[ColumnSet] = []
    repeating = {(t, (name,)) for t, names in together for name in names}
    while repeating:
        wider = {(t, (*s, name)) for t, s in repeating for name in columns[t][columns[t].index(s[-1]) + 1 :]}
        wider = {(t, s) for t, s in wider if all((t, part) in repeating for part in combinations(s, len(s) - 1))}
        repeating = {(t, s) for t, s in wider if prod(distinct[t, name] for name in s) < rows[t]}
        repeating |= repeated_sets(tables, wider - repeating)
        keys += wider - repeating
    return spark.createDataFrame([(t, ", ".join(s), len(s)) for t, s in sorted(keys)], SCHEMA)
