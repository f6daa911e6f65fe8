"""Inventory jobs over the warehouse catalog export and the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import inventory as I
from tablescope.plans.common import shop_constraints
from tablescope.plans.keys import SHOP_COLUMNS_SQL
from tablescope.sources.tables import SHOP_CATALOG, SHOP_SCHEMA, SHOP_TABLES, read_table, try_read_tables


def _catalog(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def list_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Base tables and views per user schema of the catalog, largest first."""
    (tables,) = _catalog(spark, folder, "catalog_tables")
    return I.list_schemas(tables)


def list_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Base tables named like '%orders%' with at least 1000 rows, by row count, first page of 100."""
    tables, keys = _catalog(spark, folder, "catalog_tables", "key_constraints")
    return I.list_tables(
        tables, keys, name_pattern="%orders%", min_row_count=1000, object_type="table",
        sort_by="row_count", sort_order="desc", limit=100, offset=0,
    )


def list_tables_page(spark: SparkSession, folder: str) -> DataFrame:
    """Paging facts of the '%orders%' listing at offset 100, limit 100."""
    (tables,) = _catalog(spark, folder, "catalog_tables")
    return I.list_tables_page(
        tables, name_pattern="%orders%", min_row_count=1000, object_type="table", limit=100, offset=100
    )


def list_tables_detailed(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and views of schema 'dbo', each with its ordered columns."""
    tables, columns, keys = _catalog(spark, folder, "catalog_tables", "catalog_columns", "key_constraints")
    return I.list_tables_detailed(tables, columns, keys, schema="dbo", object_type="both", limit=100, offset=0)


def describe_table(spark: SparkSession, folder: str, table: str = "order_items") -> DataFrame:
    """Columns of one shop table with types, nullability and declared key roles."""
    df = read_table(spark, folder, table)
    return I.describe_table(spark, table, df, shop_constraints(spark, folder))


def column_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog column with its table, position, type and declared key flags."""
    tables, columns, keys = _catalog(spark, folder, "catalog_tables", "catalog_columns", "key_constraints")
    return I.column_inventory(tables, columns, keys)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every shop table in one job; a table that cannot be read gets null."""
    ok, failed = try_read_tables(spark, folder, SHOP_TABLES)
    return I.row_counts(spark, ok, list(failed))


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The shop schema: one row per table with row count, column count and PK flag."""
    ok, failed = try_read_tables(spark, folder, SHOP_TABLES)
    keys = read_table(spark, folder, "key_constraints")
    return I.table_inventory(spark, ok, keys, SHOP_CATALOG, SHOP_SCHEMA, list(failed))


def relationship_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A stable short id for every declared foreign key."""
    (keys,) = _catalog(spark, folder, "key_constraints")
    return I.relationship_ids(keys)


def page_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog table and view once with its place in the name order and its page of 1000."""
    (tables,) = _catalog(spark, folder, "catalog_tables")
    return I.page_all_tables(tables, 1000)


def list_tables_by_modified(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and views, most recently modified first (nulls last), first page of 1000."""
    tables, keys = _catalog(spark, folder, "catalog_tables", "key_constraints")
    return I.list_tables(
        tables, keys, object_type="both", sort_by="last_modified", sort_order="desc", limit=1000, offset=0
    ).select(
        "position", "catalog_name", "schema_name", "table_name", "table_type", "row_count", "last_modified",
        "has_primary_key",
    )


def catalog_pk_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Declared key candidates across the whole catalog, from metadata only."""
    tables, columns, keys = _catalog(spark, folder, "catalog_tables", "catalog_columns", "key_constraints")
    return I.catalog_pk_candidates(tables, columns, keys)


def declared_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """One row per declared foreign key with its columns and referenced columns in key order."""
    (keys,) = _catalog(spark, folder, "key_constraints")
    return I.declared_foreign_keys(keys)


def fk_target_tables(spark: SparkSession, folder: str, pattern: str = "fact%") -> DataFrame:
    """Target tables of a reference search from the first catalog table, names like ``pattern``."""
    (tables,) = _catalog(spark, folder, "catalog_tables")
    return I.fk_target_tables(tables, pattern=pattern)


def score_join_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score non-key catalog columns against other tables' primary keys by name, type and structure."""
    from tablescope.operators.scoring import score_join_candidates as score

    tables, columns, keys = _catalog(spark, folder, "catalog_tables", "catalog_columns", "key_constraints")
    return score(tables, columns, keys)


LIST_SCHEMAS_SQL = """
SELECT catalog_name, schema_name,
       count(*) FILTER (WHERE table_type = 'BASE TABLE') AS table_count,
       count(*) FILTER (WHERE table_type = 'VIEW') AS view_count,
       row_number() OVER (ORDER BY count(*) FILTER (WHERE table_type = 'BASE TABLE') DESC,
                          catalog_name, schema_name)::INTEGER AS position
FROM catalog_tables WHERE schema_name NOT IN ('sys', 'INFORMATION_SCHEMA', 'guest')
GROUP BY catalog_name, schema_name
"""

LIST_TABLES_SQL = """
WITH pk AS (SELECT DISTINCT catalog_name, schema_name, table_name FROM key_constraints
            WHERE constraint_type = 'PRIMARY KEY'),
f AS (SELECT * FROM catalog_tables WHERE table_name LIKE '%orders%' AND table_type = 'BASE TABLE'
      AND coalesce(row_count, 0) >= 1000)
SELECT row_number() OVER (ORDER BY coalesce(f.row_count, 0) DESC, f.catalog_name, f.schema_name,
                          f.table_name)::INTEGER AS position,
       f.catalog_name, f.schema_name, f.table_name, 'table' AS table_type, f.row_count,
       pk.table_name IS NOT NULL AS has_primary_key, f.last_modified
FROM f LEFT JOIN pk USING (catalog_name, schema_name, table_name)
ORDER BY position LIMIT 100
"""

LIST_TABLES_PAGE_SQL = """
WITH f AS (SELECT count(*) AS total_count FROM catalog_tables WHERE table_name LIKE '%orders%'
           AND table_type = 'BASE TABLE' AND coalesce(row_count, 0) >= 1000)
SELECT total_count, 100 AS page_offset, 100 AS page_limit,
       greatest(0, least(100, total_count - 100)) AS returned,
       100 + greatest(0, least(100, total_count - 100)) < total_count AS has_more
FROM f
"""

COLUMN_INVENTORY_SQL = """
WITH flags AS (
  SELECT catalog_name, schema_name, table_name, column_name,
         bool_or(constraint_type = 'PRIMARY KEY') AS is_primary_key,
         bool_or(constraint_type = 'FOREIGN KEY') AS is_foreign_key,
         bool_or(constraint_type = 'UNIQUE') AS is_unique_constraint
  FROM key_constraints GROUP BY ALL)
SELECT c.column_uid, t.catalog_name, t.schema_name, t.table_name, t.table_type, c.column_name, c.ordinal_position,
       c.data_type, c.is_nullable, coalesce(f.is_primary_key, false) AS is_primary_key,
       coalesce(f.is_foreign_key, false) AS is_foreign_key, coalesce(f.is_unique_constraint, false) AS is_unique_constraint
FROM catalog_columns c JOIN catalog_tables t USING (table_uid)
LEFT JOIN flags f ON f.catalog_name = t.catalog_name AND f.schema_name = t.schema_name
  AND f.table_name = t.table_name AND f.column_name = c.column_name
"""

RELATIONSHIP_IDS_SQL = """
SELECT constraint_uid, table_name AS source_table, column_name AS source_column, ref_table_name AS target_table,
       ref_column_name AS target_column,
       substr(sha256(table_name || '.' || column_name || ':' || ref_table_name || '.' || ref_column_name), 1, 16)
         AS relationship_id
FROM key_constraints WHERE constraint_type = 'FOREIGN KEY'
"""

PAGE_ALL_TABLES_SQL = """
SELECT catalog_name, schema_name, table_name, position, ((position - 1) // 1000 + 1)::INTEGER AS page_number
FROM (SELECT catalog_name, schema_name, table_name,
             row_number() OVER (ORDER BY table_name, schema_name, catalog_name) AS position
      FROM catalog_tables)
"""

LIST_TABLES_BY_MODIFIED_SQL = """
WITH pk AS (SELECT DISTINCT catalog_name, schema_name, table_name FROM key_constraints
            WHERE constraint_type = 'PRIMARY KEY')
SELECT row_number() OVER (ORDER BY t.last_modified DESC NULLS LAST, t.catalog_name, t.schema_name,
                          t.table_name)::INTEGER AS position,
       t.catalog_name, t.schema_name, t.table_name,
       CASE t.table_type WHEN 'BASE TABLE' THEN 'table' WHEN 'VIEW' THEN 'view' ELSE t.table_type END AS table_type,
       t.row_count, t.last_modified, pk.table_name IS NOT NULL AS has_primary_key
FROM catalog_tables t LEFT JOIN pk USING (catalog_name, schema_name, table_name)
WHERE t.table_type IN ('BASE TABLE', 'VIEW')
ORDER BY position LIMIT 1000
"""

FK_TARGET_TABLES_SQL = """
WITH src AS (SELECT * FROM catalog_tables ORDER BY table_uid LIMIT 1)
SELECT row_number() OVER (ORDER BY t.table_name)::INTEGER AS target_order, t.catalog_name, t.schema_name,
       t.table_name, 'schema: ' || t.schema_name || ', pattern: fact%, pk_candidates_only: true' AS search_scope
FROM catalog_tables t JOIN src ON t.catalog_name = src.catalog_name AND t.schema_name = src.schema_name
WHERE t.table_type = 'BASE TABLE' AND t.table_uid <> src.table_uid AND t.table_name LIKE 'fact%'
"""

ROW_COUNTS_SQL = """
SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'shipping_addresses', count(*) FROM shipping_addresses
UNION ALL SELECT 'product_reviews', count(*) FROM product_reviews
"""

TABLE_INVENTORY_SQL = """
WITH c AS (
  SELECT 'shop_customers' AS table_name, count(*) AS row_count, 11 AS column_count FROM shop_customers
  UNION ALL SELECT 'products', count(*), 13 FROM products
  UNION ALL SELECT 'shop_orders', count(*), 9 FROM shop_orders
  UNION ALL SELECT 'order_items', count(*), 6 FROM order_items
  UNION ALL SELECT 'shipping_addresses', count(*), 7 FROM shipping_addresses
  UNION ALL SELECT 'product_reviews', count(*), 8 FROM product_reviews
), pk AS (SELECT DISTINCT table_name FROM key_constraints
          WHERE constraint_type = 'PRIMARY KEY' AND catalog_name = 'shopdb' AND schema_name = 'shop')
SELECT 'shop' AS schema_name, c.table_name, 'table' AS table_type, row_count, column_count::INTEGER AS column_count,
       pk.table_name IS NOT NULL AS has_primary_key
FROM c LEFT JOIN pk USING (table_name)
"""

CATALOG_PK_CANDIDATES_SQL = """
WITH kc AS (SELECT * FROM key_constraints WHERE constraint_type IN ('PRIMARY KEY', 'UNIQUE')),
sizes AS (SELECT catalog_name, schema_name, table_name, constraint_name, count(*) AS key_column_count
          FROM kc GROUP BY ALL),
cols AS (SELECT t.catalog_name, t.schema_name, t.table_name, c.column_name, c.data_type
         FROM catalog_columns c JOIN catalog_tables t USING (table_uid)),
m AS (SELECT kc.*, s.key_column_count, cols.data_type,
             row_number() OVER (PARTITION BY kc.catalog_name, kc.schema_name, kc.table_name, kc.column_name
                                ORDER BY CASE WHEN kc.constraint_type = 'PRIMARY KEY' THEN 0 ELSE 1 END,
                                         kc.constraint_name, kc.constraint_uid) AS pick
      FROM kc JOIN sizes s USING (catalog_name, schema_name, table_name, constraint_name)
      JOIN cols USING (catalog_name, schema_name, table_name, column_name))
SELECT catalog_name, schema_name, table_name, column_name, data_type, constraint_type, true AS is_unique,
       constraint_type = 'PRIMARY KEY' AS is_non_null,
       lower(data_type) IN ('int', 'bigint', 'smallint', 'tinyint', 'uniqueidentifier') AS is_pk_type,
       key_column_count::INTEGER AS key_column_count, is_enforced AS constraint_enforced
FROM m WHERE pick = 1
"""

DECLARED_FOREIGN_KEYS_SQL = """
SELECT catalog_name, schema_name, table_name, constraint_name,
       list(column_name ORDER BY key_ordinal, constraint_uid) AS columns,
       coalesce(min(ref_schema_name), any_value(schema_name)) AS ref_schema,
       min(ref_table_name) AS ref_table,
       list(ref_column_name ORDER BY key_ordinal, constraint_uid) AS ref_columns
FROM key_constraints WHERE constraint_type = 'FOREIGN KEY'
GROUP BY catalog_name, schema_name, table_name, constraint_name
"""

LIST_TABLES_DETAILED_SQL = """
WITH page AS (
  SELECT * FROM catalog_tables WHERE schema_name = 'dbo' AND table_type IN ('BASE TABLE', 'VIEW')
  ORDER BY table_name, catalog_name LIMIT 100),
pk AS (SELECT DISTINCT catalog_name, schema_name, table_name, column_name FROM key_constraints
       WHERE constraint_type = 'PRIMARY KEY'),
cols AS (
  SELECT c.table_uid,
         list({'ordinal_position': c.ordinal_position, 'column_name': c.column_name, 'data_type': c.data_type,
               'is_nullable': c.is_nullable, 'is_primary_key': pk.column_name IS NOT NULL}
              ORDER BY c.ordinal_position, c.column_uid) AS columns
  FROM catalog_columns c JOIN page p USING (table_uid)
  LEFT JOIN pk ON pk.catalog_name = p.catalog_name AND pk.schema_name = p.schema_name
    AND pk.table_name = p.table_name AND pk.column_name = c.column_name
  GROUP BY c.table_uid)
SELECT p.catalog_name, p.schema_name, p.table_name,
       CASE p.table_type WHEN 'BASE TABLE' THEN 'table' WHEN 'VIEW' THEN 'view' ELSE p.table_type END AS table_type,
       p.row_count, coalesce(cols.columns, []) AS columns
FROM page p LEFT JOIN cols USING (table_uid)
"""


DESCRIBE_TABLE_SQL = "WITH " + SHOP_COLUMNS_SQL + """,
kc AS (SELECT * FROM key_constraints WHERE catalog_name = 'shopdb' AND schema_name = 'shop'
       AND table_name = 'order_items'),
roles AS (SELECT column_name, bool_or(constraint_type = 'PRIMARY KEY') AS pk, bool_or(constraint_type = 'FOREIGN KEY') AS fk,
                 min(ref_schema_name) FILTER (WHERE constraint_type = 'FOREIGN KEY') AS ref_schema,
                 min(ref_table_name) FILTER (WHERE constraint_type = 'FOREIGN KEY') AS ref_table,
                 min(ref_column_name) FILTER (WHERE constraint_type = 'FOREIGN KEY') AS ref_column
          FROM kc GROUP BY column_name)
SELECT c.ordinal_position::INTEGER AS ordinal_position, c.column_name, c.data_type, true AS is_nullable,
       coalesce(r.pk, false) AS is_primary_key, coalesce(r.fk, false) AS is_foreign_key, r.ref_schema, r.ref_table,
       r.ref_column
FROM cols c LEFT JOIN roles r USING (column_name) WHERE c.table_name = 'order_items'
"""
