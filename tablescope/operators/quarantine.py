"""Rows that break declared keys, set apart with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.keys import FK, PK, UNIQUE
from tablescope.operators.profile import column_refs
from tablescope.operators.references import canonical_value, distinct_values


def key_violations(tables: dict[str, DataFrame], constraints: DataFrame) -> dict[str, DataFrame]:
    """For each table with declared keys, the rows that break one, once per broken constraint.

    Added columns: _constraint_name, _reason ('null', 'repeated' or 'missing') and _value, the
    key's value as text. Repeated values are found by a count per value, so a frequent one is
    folded before the shuffle. Constraints on columns that a table lacks are left out.
    """
    broken: dict[str, list[DataFrame]] = {}
    for c in constraints.where(F.col("constraint_type").isin(PK, UNIQUE, FK)).collect():
        df = tables.get(c["table_name"])
        if df is None or c["column_name"] not in df.columns:
            continue
        ref = column_refs(c["table_name"], df, [c["column_name"]])[0]
        column = F.col(f"`{ref.name}`")
        rows = df.withColumns({"_constraint_name": F.lit(c["constraint_name"]), "_value": column.cast("string"), "v": canonical_value(column, ref.dtype)})
        if c["constraint_type"] == FK:
            found = rows.where(column.isNotNull())
            target = tables.get(c["ref_table_name"])
            if target is not None and c["ref_column_name"] in target.columns:
                found = found.join(distinct_values(target, column_refs(c["ref_table_name"], target, [c["ref_column_name"]])[0]), "v", "left_anti")
            parts = [found.withColumn("_reason", F.lit("missing"))]
        else:
            repeated = rows.where(column.isNotNull()).groupBy("v").count().where("count > 1").select("v")
            parts = [rows.join(repeated, "v", "left_semi").withColumn("_reason", F.lit("repeated"))]
            if c["constraint_type"] == PK:
                parts.append(rows.where(column.isNull()).withColumn("_reason", F.lit("null")))
        broken.setdefault(c["table_name"], []).extend(p.select(*df.columns, "_constraint_name", "_reason", "_value") for p in parts)
    return {table: reduce(DataFrame.unionByName, parts) for table, parts in broken.items()}
