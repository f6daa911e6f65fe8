"""Jobs over a whole warehouse: its data dictionary, related tables, and rows that break declared keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import dictionary, inventory
from tablescope.operators.join_paths import join_paths
from tablescope.operators.quarantine import key_violations
from tablescope.plans.common import fresh_dir, result_dir, shop, shop_constraints
from tablescope.session import path_join
from tablescope.sources.tables import read_table
from tablescope.sources.written import write_text_files


def document_catalog(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Data dictionary of the warehouse: one markdown document per base table.

    Each run also writes them to a new folder under ``output``, a text file in a folder for each table.
    """
    tables, columns, keys = (read_table(spark, folder, n) for n in ("catalog_tables", "catalog_columns", "key_constraints"))
    documents = dictionary.table_documents(tables, columns, keys)
    location = fresh_dir(output or result_dir(spark, "document_catalog", folder))
    documents.write.parquet(path_join(location, "table"))
    documents = spark.read.schema(documents.schema).parquet(path_join(location, "table"))
    write_text_files(documents, "table_uid", "document", path_join(location, "markdown"))
    return documents


def related_table_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of catalog tables that declared foreign keys connect, directly or through others."""
    return dictionary.related_groups(read_table(spark, folder, "catalog_tables"), read_table(spark, folder, "key_constraints"))


def find_join_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest chain of declared foreign keys between any two catalog tables that links connect."""
    return join_paths(read_table(spark, folder, "catalog_tables"), read_table(spark, folder, "key_constraints"))


def list_tables_in_schemas(spark: SparkSession, folder: str, schemas=("dbo", "staging", "archive")) -> DataFrame:
    """All tables and views of several schemas in one order, most rows first."""
    return inventory.list_schemas_tables(read_table(spark, folder, "catalog_tables"), read_table(spark, folder, "key_constraints"), schemas)


def quarantine_key_violations(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rows of the shop that break a declared key, by constraint and row id (a table's first column).

    The broken rows are written whole, table by table, to a new folder under ``output``. Rows
    that share an id and break the same constraint are counted; the smallest value is shown.
    """
    tables = shop(spark, folder)
    location = fresh_dir(output or result_dir(spark, "quarantine", folder))
    parts = []
    for table, rows in key_violations(tables, shop_constraints(spark, folder)).items():
        rows.write.parquet(path_join(location, table))
        row_id = F.col(f"`{tables[table].columns[0]}`").cast("bigint").alias("row_id")
        found = spark.read.schema(rows.schema).parquet(path_join(location, table))
        found = found.groupBy(F.lit(table).alias("table_name"), F.col("_constraint_name").alias("constraint_name"), row_id)
        parts.append(found.agg(F.min("_reason").alias("reason"), F.min("_value").alias("value"), F.count(F.lit(1)).alias("source_rows")))
    if not parts:
        return spark.createDataFrame([], "table_name string, constraint_name string, row_id bigint, reason string, value string, source_rows bigint")
    return reduce(DataFrame.unionByName, parts)


LIST_TABLES_IN_SCHEMAS_SQL = """
SELECT table_uid, row_number() OVER (ORDER BY coalesce(row_count, 0) DESC, catalog_name, schema_name, table_name, table_uid)::INTEGER AS position,
       catalog_name, schema_name, table_name, CASE table_type WHEN 'BASE TABLE' THEN 'table' ELSE 'view' END AS table_type, row_count,
       EXISTS (FROM key_constraints k WHERE constraint_type = 'PRIMARY KEY' AND k.catalog_name = t.catalog_name
               AND k.schema_name = t.schema_name AND k.table_name = t.table_name) AS has_primary_key
FROM catalog_tables t WHERE schema_name IN ('dbo', 'staging', 'archive')
"""

DOCUMENT_CATALOG_SQL = """
WITH c AS (
  SELECT table_uid, string_agg('- **' || coalesce(column_name, '') || '**: ' || coalesce(data_type, '') ||
                               CASE WHEN is_nullable THEN ' (NULL)' ELSE ' (NOT NULL)' END || chr(10), '' ORDER BY ordinal_position, column_uid) AS lines
  FROM catalog_columns GROUP BY table_uid),
p AS (
  SELECT catalog_name, schema_name, table_name, string_agg(coalesce(column_name, ''), ', ' ORDER BY key_ordinal, constraint_uid) AS cols
  FROM key_constraints WHERE constraint_type = 'PRIMARY KEY' GROUP BY ALL),
f1 AS (
  SELECT catalog_name, schema_name, table_name, constraint_name, ref_table_name,
         string_agg(coalesce(column_name, ''), ', ' ORDER BY key_ordinal, constraint_uid) AS a,
         string_agg(coalesce(ref_column_name, ''), ', ' ORDER BY key_ordinal, constraint_uid) AS b
  FROM key_constraints WHERE constraint_type = 'FOREIGN KEY' GROUP BY ALL),
f AS (
  SELECT catalog_name, schema_name, table_name,
         string_agg('- ' || a || ' → ' || coalesce(ref_table_name, '') || '.' || b || chr(10), '' ORDER BY constraint_name, ref_table_name) AS lines
  FROM f1 GROUP BY ALL)
SELECT t.table_uid, t.catalog_name, t.schema_name, t.table_name,
       '## Table: `' || coalesce(t.table_name, '') || '`' || chr(10) || '### Columns' || chr(10) || coalesce(c.lines, '') ||
       coalesce(chr(10) || '**Primary Key**: ' || p.cols || chr(10), '') ||
       coalesce(chr(10) || '**Foreign Keys**:' || chr(10) || f.lines, '') AS document
FROM catalog_tables t LEFT JOIN c USING (table_uid) LEFT JOIN p USING (catalog_name, schema_name, table_name)
LEFT JOIN f USING (catalog_name, schema_name, table_name) WHERE t.table_type = 'BASE TABLE'
"""

RELATED_TABLE_GROUPS_SQL = """
WITH RECURSIVE link AS (
  SELECT DISTINCT a.table_uid AS a, b.table_uid AS b
  FROM key_constraints k
  JOIN catalog_tables a ON a.catalog_name = k.catalog_name AND a.schema_name = k.schema_name AND a.table_name = k.table_name
  JOIN catalog_tables b ON b.catalog_name = k.catalog_name AND b.schema_name = coalesce(k.ref_schema_name, k.schema_name) AND b.table_name = k.ref_table_name
  WHERE constraint_type = 'FOREIGN KEY'),
both_ways AS (SELECT a, b FROM link UNION SELECT b, a FROM link),
reach AS (SELECT table_uid AS a, table_uid AS b FROM catalog_tables UNION SELECT r.a, l.b FROM reach r JOIN both_ways l ON r.b = l.a),
groups AS (SELECT a AS table_uid, min(b) AS group_uid FROM reach GROUP BY a)
SELECT table_uid, group_uid, count(*) OVER (PARTITION BY group_uid) AS group_tables FROM catalog_tables JOIN groups USING (table_uid)
"""
