"""What changed: column contents between two periods, and a warehouse catalog since it was last saved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.operators.profile import column_refs, frequency_value
from tablescope.session import path_join


def compare_periods(tables: dict[str, DataFrame], is_new: dict[str, Column]) -> DataFrame:
    """Rows, nulls and distinct values of every plain column before and since a change, one row per column.

    ``is_new`` tells each table's new rows from its old ones. ``appeared`` counts the values that
    only new rows hold, ``vanished`` those that only old rows hold. Each value is counted for both
    periods at once, so a column's values are shuffled once. Nested and binary columns are left out.
    """
    plain = (T.BooleanType, T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)
    refs = [r for t, df in tables.items() for r in column_refs(t, df) if isinstance(r.dtype, plain)]
    by_type: dict[str, dict[str, list[Column]]] = {}
    for cid, ref in enumerate(refs):
        kind, value = frequency_value(ref)
        by_type.setdefault(kind, {}).setdefault(ref.table, []).append(F.struct(F.lit(cid).alias("cid"), value.alias("v")))
    counts = (F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    parts = []
    for per_table in by_type.values():
        values = [tables[t].select(is_new[t].alias("is_new"), F.inline(F.array(*pairs))) for t, pairs in per_table.items()]
        values = reduce(DataFrame.unionByName, values).where("v IS NOT NULL")
        parts.append(values.groupBy("cid", "v").agg(*counts).select("cid", "old", "new"))
    number = lambda condition: F.count_if(F.expr(condition)).alias(condition)
    held = reduce(DataFrame.unionByName, parts).groupBy("cid").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), *map(number, ("old > 0", "new > 0", "old = 0", "new = 0"))
    )
    rows = [df.select(is_new[t].alias("is_new")).agg(*counts).select(F.lit(t).alias("table_name"), "old", "new") for t, df in tables.items()]
    rows = reduce(DataFrame.unionByName, rows).toDF("table_name", "old_rows", "new_rows")
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame([(k, r.table, r.name) for k, r in enumerate(refs)], "cid int, table_name string, column_name string")

    def null_share(period: str) -> Column:
        total = F.col(f"{period}_rows")
        nulls = 100.0 * (total - F.coalesce(period, F.lit(0))) / F.greatest(total, F.lit(1))
        return nulls.alias(f"{period}_null_percentage")

    found = lambda condition, name: F.coalesce(F.col(f"`{condition}`"), F.lit(0)).cast("long").alias(name)
    return names.join(rows, "table_name").join(held, "cid", "left").select(
        "table_name",
        "column_name",
        "old_rows",
        "new_rows",
        null_share("old"),
        null_share("new"),
        found("old > 0", "old_distinct"),
        found("new > 0", "new_distinct"),
        found("old = 0", "appeared"),
        found("new = 0", "vanished"),
    )


def save_catalog(tables: DataFrame, columns: DataFrame, folder: str) -> None:
    """Write a catalog's tables and columns to a new folder, for a later comparison."""
    tables.write.parquet(path_join(folder, "tables"))
    columns.write.parquet(path_join(folder, "columns"))


def saved_catalog(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(path_join(folder, "tables")), spark.read.parquet(path_join(folder, "columns"))


def schema_drift(saved: tuple[DataFrame, DataFrame], current: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Tables that were added, removed or modified between two states of a catalog (tables, columns).

    Tables and columns are matched by their uids. A column is changed if its type or nullability
    differs. The lists name columns in table order; columns without their table don't count.
    """
    names = ["catalog_name", "schema_name", "table_name"]
    facts = F.struct("column_name", "ordinal_position", "data_type", "is_nullable")

    def state(tables: DataFrame, columns: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        tables = tables.select("table_uid", F.struct(*names).alias(name))
        return tables, columns.join(tables, "table_uid", "left_semi").select("table_uid", "column_uid", facts.alias(name))

    (old_tables, old_columns), (new_tables, new_columns) = state(*saved, "old"), state(*current, "new")
    same = F.col("old.data_type").eqNullSafe(F.col("new.data_type")) & F.col("old.is_nullable").eqNullSafe(F.col("new.is_nullable"))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    columns = old_columns.join(new_columns, ["table_uid", "column_uid"], "full").withColumn("kind", kind).where("kind IS NOT NULL")
    known = F.coalesce("new", "old")
    columns = columns.select("table_uid", "kind", F.struct(known["ordinal_position"].alias("at"), "column_uid", known["column_name"].alias("name")).alias("c"))
    listed = [F.sort_array(F.collect_list(F.when(F.col("kind") == k, F.col("c"))))["name"].alias(f"{k}_columns") for k in ("added", "removed", "changed")]
    columns = columns.groupBy("table_uid").agg(*listed)  # as many entries as the table has columns
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("added_columns").isNotNull(), "modified")
    tables = old_tables.join(new_tables, "table_uid", "full").join(columns, "table_uid", "left").withColumn("change", change)
    lists = [F.coalesce(f"{k}_columns", F.array().cast("array<string>")).alias(f"{k}_columns") for k in ("added", "removed", "changed")]
    return tables.where("change IS NOT NULL").select("table_uid", *[known[n].alias(n) for n in names], "change", *lists)
