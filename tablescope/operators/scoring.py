"""Likely joins in a warehouse catalog, judged by how a column's name refers to another table's key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_AND_KEY = 1.0  # customer_id or CustomerID for customers.id or customers.customer_id
KEY_NAME = 0.7  # order_number for a key called order_number
OTHER_SCHEMA = 0.8  # the only table of that name, in another schema
OWN_VALUES = 0.9  # a column declared unique is seldom a reference


def _plain(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))


def _kind(type_name: Column) -> Column:
    name = F.lower(type_name)
    return (
        F.when(name.rlike("int|decimal|numeric|long"), "number")
        .when(name.rlike("char|text|string"), "text")
        .when(name.rlike("uniqueidentifier|uuid"), "uuid")
        .otherwise(name)
    )


def score_join_candidates(tables: DataFrame, columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Non-key columns that name the one-column primary key of another table, best first.

    A column refers to a key by the table's name, singular or plural, followed by ``id`` or by
    the key's name, or else by the key's own name. A key called just ``id`` says nothing by
    itself. Types of different kinds rule a join out; confidence drops by a tenth if only
    their kinds agree, and by another if the column alone is declared unique.

    Keys of the column's own schema come first. If none there has the name, the column can
    refer to a table of another schema in the catalog, provided that only one goes by that name:
    of several, none is likelier than the others. Both sides meet in equality joins on the name,
    so the candidates grow with the catalog and not with its square.
    """
    where = ["catalog_name", "schema_name", "table_name"]
    primary = constraints.where("constraint_type = 'PRIMARY KEY'").groupBy(*where)
    primary = primary.agg(F.count(F.lit(1)).alias("n"), F.min("column_name").alias("column_name")).where("n = 1").drop("n")
    unique = constraints.where("constraint_type = 'UNIQUE'").groupBy(*where, "constraint_name")
    unique = unique.agg(F.count(F.lit(1)).alias("n"), F.min("column_name").alias("column_name")).where("n = 1")
    unique = unique.select(*where, "column_name", F.lit(OWN_VALUES).alias("structure_score")).distinct()
    every = columns.join(tables.select("table_uid", *where), "table_uid").select(*where, "column_name", "data_type")
    keys = every.join(primary, [*where, "column_name"])
    others = every.join(primary, [*where, "column_name"], "left_anti").join(unique, [*where, "column_name"], "left")

    key, table = _plain(F.col("column_name")), _plain(F.col("table_name"))
    single = F.regexp_replace(F.regexp_replace(table, "ies$", "y"), "s$", "")
    named = [F.concat(t, end) for t in (table, single) for end in (F.lit("id"), key)]
    forms = F.array(*[F.struct(n.alias("name"), F.lit(TABLE_AND_KEY).alias("name_score")) for n in named])
    own = F.struct(key.alias("name"), F.lit(KEY_NAME).alias("name_score"))
    targets = keys.select(
        "catalog_name",
        "schema_name",
        F.col("table_name").alias("target_table"),
        F.col("column_name").alias("target_column"),
        F.col("data_type").alias("target_type"),
        F.explode(F.when(key == "id", forms).otherwise(F.concat(forms, F.array(own)))).alias("f"),
    )
    targets = targets.groupBy("catalog_name", "schema_name", "target_table", "target_column", "target_type", "f.name")
    targets = targets.agg(F.max("f.name_score").alias("name_score"))
    sources = others.withColumnsRenamed({"table_name": "source_table", "column_name": "source_column"}).withColumn("name", _plain(F.col("source_column")))
    spot = ["catalog_name", "schema_name", "name"]
    near = sources.join(targets.withColumn("target_schema", F.col("schema_name")), spot).withColumn("place_score", F.lit(1.0))
    only = targets.where(F.col("name_score") == TABLE_AND_KEY).groupBy("catalog_name", "name")
    only = only.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("schema_name", *[c for c in targets.columns if c not in spot])).alias("t"))
    only = only.where("n = 1").select("catalog_name", "name", F.col("t.schema_name").alias("target_schema"), *[f"t.{c}" for c in targets.columns if c not in spot])
    far = sources.join(targets, spot, "left_anti").join(only, ["catalog_name", "name"]).withColumn("place_score", F.lit(OTHER_SCHEMA))

    same_type = F.lower("data_type") == F.lower("target_type")
    scores = ["name_score", "type_score", "structure_score", "place_score"]
    return (
        near.unionByName(far)
        .where((F.col("schema_name") != F.col("target_schema")) | (F.col("source_table") != F.col("target_table")))
        .where(_kind(F.col("data_type")) == _kind(F.col("target_type")))
        .withColumn("type_score", F.when(same_type, 1.0).otherwise(0.9))
        .fillna(1.0, ["structure_score"])
        .withColumn("confidence", F.round(reduce(Column.__mul__, map(F.col, scores)), 2))
        .select("catalog_name", "schema_name", "source_table", "source_column", "target_schema", "target_table", "target_column", *scores, "confidence")
        .orderBy(F.desc("confidence"), "catalog_name", "schema_name", "source_table", "source_column", "target_table")
    )
