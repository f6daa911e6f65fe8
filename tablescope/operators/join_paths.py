"""Shortest chains of declared foreign keys between the tables of a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.keys import FK
from tablescope.sources.written import written


def table_links(tables: DataFrame, constraints: DataFrame) -> DataFrame:
    """(a, b): the table_uids of each declared foreign key's two tables, every table of a name included."""
    end = lambda uid, schema, table: tables.select(
        "catalog_name", F.col("schema_name").alias(schema), F.col("table_name").alias(table), F.col("table_uid").alias(uid)
    )
    references = constraints.where(F.col("constraint_type") == FK).select(
        "catalog_name", "schema_name", "table_name", F.coalesce("ref_schema_name", "schema_name").alias("ref_schema"), "ref_table_name"
    )
    source, target = end("a", "schema_name", "table_name"), end("b", "ref_schema", "ref_table_name")
    linked = references.distinct().join(source, ["catalog_name", "schema_name", "table_name"])
    return linked.join(target, ["catalog_name", "ref_schema", "ref_table_name"]).select("a", "b")


def join_paths(tables: DataFrame, constraints: DataFrame) -> DataFrame:
    """(from_uid, to_uid, joins, path) for each pair of tables that foreign keys connect, smaller uid first.

    All tables search at once, one link further in each round. Of equally short chains the one
    with the smaller uid at the first difference wins; its beginning is itself such a chain, so
    one path for each pair and round is enough. A table's neighbours are at most one step nearer
    or farther than itself, so a round looks back at two rounds only, not at all found pairs.
    """
    links = table_links(tables, constraints).where("a <> b")
    links = written(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "both-ways")
    pair = ["from_uid", "to_uid"]
    before = links.select(F.col("a").alias("from_uid"), F.col("a").alias("to_uid")).distinct()
    last = links.select(F.col("a").alias("from_uid"), F.col("b").alias("to_uid"), F.array("a", "b").alias("path"))
    found = last
    while True:
        further = last.join(links, F.col("to_uid") == F.col("a")).select("from_uid", F.col("b").alias("to_uid"), "path")
        further = further.join(before.select(pair).unionByName(last.select(pair)), pair, "left_anti")
        further = written(further.groupBy(pair).agg(F.min("path").alias("path")), "join-paths")
        if further.isEmpty():
            break
        further = further.withColumn("path", F.concat("path", F.array("to_uid")))
        found = found.unionByName(further)
        before, last = last, further
    return found.where("from_uid < to_uid").select(*pair, (F.size("path") - 1).alias("joins"), "path")
