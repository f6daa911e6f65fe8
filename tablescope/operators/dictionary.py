"""A warehouse catalog as documents and as groups of related tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.operators.components import components
from tablescope.operators.inventory import BASE_TABLE, TABLE_KEYS
from tablescope.operators.keys import FK, PK


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _in_order(value: Column, *order: str) -> Column:
    """The group's values as an array, sorted by ``order``; a group is one table's metadata."""
    return F.transform(F.sort_array(F.collect_list(F.struct(*order, value.alias("_value")))), lambda x: x["_value"])


def table_documents(catalog_tables: DataFrame, catalog_columns: DataFrame, key_constraints: DataFrame) -> DataFrame:
    """A markdown document for each base table: its columns, primary key and foreign keys.

    Null names read as empty text. A table without keys lacks their parts.
    """
    null = F.when(F.col("is_nullable"), " (NULL)\n").otherwise(" (NOT NULL)\n")
    line = F.concat(F.lit("- **"), _text("column_name"), F.lit("**: "), _text("data_type"), null)
    columns = catalog_columns.groupBy("table_uid").agg(F.array_join(_in_order(line, "ordinal_position", "column_uid"), "").alias("_columns"))

    names = lambda c: F.array_join(_in_order(_text(c), "key_ordinal", "constraint_uid"), ", ")
    primary = key_constraints.where(F.col("constraint_type") == PK).groupBy(*TABLE_KEYS).agg(names("column_name").alias("_primary"))
    foreign = key_constraints.where(F.col("constraint_type") == FK).groupBy(*TABLE_KEYS, "constraint_name", "ref_table_name")
    foreign = foreign.agg(names("column_name").alias("_from"), names("ref_column_name").alias("_to"))
    reference = F.concat(F.lit("- "), F.col("_from"), F.lit(" → "), _text("ref_table_name"), F.lit("."), F.col("_to"), F.lit("\n"))
    foreign = foreign.groupBy(*TABLE_KEYS).agg(F.array_join(_in_order(reference, "constraint_name", "ref_table_name"), "").alias("_foreign"))

    document = F.concat(
        F.lit("## Table: `"), _text("table_name"), F.lit("`\n### Columns\n"), _text("_columns"),
        F.coalesce(F.concat(F.lit("\n**Primary Key**: "), F.col("_primary"), F.lit("\n")), F.lit("")),
        F.coalesce(F.concat(F.lit("\n**Foreign Keys**:\n"), F.col("_foreign")), F.lit("")),
    )
    tables = catalog_tables.where(F.col("table_type") == BASE_TABLE).select("table_uid", *TABLE_KEYS)
    joined = tables.join(columns, "table_uid", "left").join(primary, TABLE_KEYS, "left").join(foreign, TABLE_KEYS, "left")
    return joined.select("table_uid", *TABLE_KEYS, document.alias("document"))


def related_groups(catalog_tables: DataFrame, key_constraints: DataFrame) -> DataFrame:
    """Groups of tables that declared foreign keys connect: table_uid, group_uid, group_tables.

    A reference without a schema means the table's own. Tables that share a linked name belong
    together. ``group_uid`` is the smallest table_uid that links reach.
    """
    named = catalog_tables.groupBy(*TABLE_KEYS).agg(F.min("table_uid").alias("first"))
    end = lambda name: named.select(*[F.col(k).alias(f"{name}_{k}") for k in TABLE_KEYS], F.col("first").alias(name))
    links = key_constraints.where(F.col("constraint_type") == FK).select(
        *[F.col(k).alias(f"a_{k}") for k in TABLE_KEYS],
        F.col("catalog_name").alias("b_catalog_name"),
        F.coalesce("ref_schema_name", "schema_name").alias("b_schema_name"),
        F.col("ref_table_name").alias("b_table_name"),
    )
    links = links.distinct().join(end("a"), [f"a_{k}" for k in TABLE_KEYS]).join(end("b"), [f"b_{k}" for k in TABLE_KEYS]).select("a", "b")
    linked = links.select(F.explode(F.array("a", "b")).alias("first")).distinct()
    same_name = catalog_tables.join(named.join(linked, "first"), TABLE_KEYS).select(F.col("table_uid").alias("a"), F.col("first").alias("b"))
    found = components(links.unionByName(same_name)).withColumnRenamed("node", "table_uid")
    groups = catalog_tables.select("table_uid").join(found, "table_uid", "left")
    groups = groups.select("table_uid", F.coalesce("component", "table_uid").alias("group_uid"))
    return groups.join(groups.groupBy("group_uid").agg(F.count(F.lit(1)).alias("group_tables")), "group_uid").select("table_uid", "group_uid", "group_tables")
