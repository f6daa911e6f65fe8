"""Reference (foreign-key) discovery over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import references as R
from tablescope.operators.profile import column_refs
from tablescope.plans.common import fresh_dir, result_dir, shop, shop_constraints
from tablescope.plans.keys import SHOP_COLUMNS_SQL, SHOP_KEY_CANDIDATES_SQL
from tablescope.session import path_join
from tablescope.sources.tables import SHOP_SCHEMA, SHOP_TABLES, read_table


def find_fk_candidates(
    spark: SparkSession, folder: str, source_table: str = "shop_orders", source_column: str = "customer_id"
) -> DataFrame:
    """Key columns of the other shop tables one source column may reference, without reading values."""
    tables = shop(spark, folder)
    return R.fk_candidates(
        spark,
        tables,
        shop_constraints(spark, folder),
        source_table,
        source_column,
        [t for t in SHOP_TABLES if t != source_table],
        pk_candidates_only=True,
        limit=100,
        include_overlap=False,
        source_schema=SHOP_SCHEMA,
        target_schema=SHOP_SCHEMA,
    )


def find_fk_candidates_overlap(
    spark: SparkSession, folder: str, source_table: str = "product_reviews", source_column: str = "customer_id"
) -> DataFrame:
    """Reference candidates of one source column with the measured share of its values in each."""
    tables = shop(spark, folder)
    out = R.fk_candidates(
        spark,
        tables,
        shop_constraints(spark, folder),
        source_table,
        source_column,
        [t for t in SHOP_TABLES if t != source_table],
        pk_candidates_only=True,
        limit=100,
        include_overlap=True,
        source_schema=SHOP_SCHEMA,
        target_schema=SHOP_SCHEMA,
    )
    return out.select(
        "target_table",
        "target_column",
        "target_data_type",
        "target_is_primary_key",
        "target_is_unique",
        "target_is_nullable",
        "candidate_order",
        "source_distinct",
        "overlap_count",
        "overlap_percentage",
        "total_found",
        "was_limited",
        "search_scope",
    )


def find_fk_candidates_by_pattern(spark: SparkSession, folder: str | None, pattern: str = "product%") -> DataFrame:
    """Keys that order_items.product_id may reference, in the tables whose names match a pattern."""
    found = R.fk_candidates(
        spark,
        shop(spark, folder),
        shop_constraints(spark, folder),
        "order_items",
        "product_id",
        SHOP_TABLES,
        limit=0,
        include_overlap=True,
        target_schema=SHOP_SCHEMA,
        name_pattern=pattern,
    )
    return found.select(
        "target_table",
        "target_column",
        "target_is_primary_key",
        "target_is_unique",
        "source_distinct",
        "overlap_count",
        "overlap_percentage",
        "search_scope",
    )


def fk_candidates_limited(
    spark: SparkSession, folder: str, source_table: str = "order_items", source_column: str = "product_id", limit: int = 5
) -> DataFrame:
    """Every column of the other shop tables as a candidate, cut to the first ``limit``."""
    tables = shop(spark, folder)
    out = R.fk_candidates(
        spark,
        tables,
        shop_constraints(spark, folder),
        source_table,
        source_column,
        [t for t in SHOP_TABLES if t != source_table],
        pk_candidates_only=False,
        limit=limit,
        source_schema=SHOP_SCHEMA,
        target_schema=SHOP_SCHEMA,
    )
    return out.select(
        "candidate_order",
        "target_table",
        "target_column",
        "target_data_type",
        "target_is_primary_key",
        "target_is_unique",
        "target_is_nullable",
        "total_found",
        "was_limited",
    )


def value_overlap(
    spark: SparkSession,
    folder: str,
    source=("shipping_addresses", "customer_id"),
    target=("shop_customers", "customer_id"),
) -> DataFrame:
    """Distinct values of a reference column found in the column it seems to reference."""
    sdf, tdf = read_table(spark, folder, source[0]), read_table(spark, folder, target[0])
    return R.value_overlap(
        sdf, column_refs(source[0], sdf, [source[1]])[0], tdf, column_refs(target[0], tdf, [target[1]])[0]
    )


def overlap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Shared distinct values of every ordered pair of integer columns in different shop tables."""
    return R.overlap_matrix(shop(spark, folder))


def discover_relationships(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every integer column whose values meet another table's key candidate, written by relationship_id.

    Each run writes a new folder under ``output`` (by default in the shared folder).
    """
    found = R.discover_relationships(spark, shop(spark, folder), shop_constraints(spark, folder))
    location = fresh_dir(output or result_dir(spark, "relationships", folder))
    found.repartition(1, "relationship_id").sortWithinPartitions("relationship_id").write.parquet(location)
    return spark.read.schema(found.schema).parquet(location)


def declared_fk_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each declared foreign key checked against the data: orphan values and rows."""
    return R.declared_fk_check(spark, shop(spark, folder), shop_constraints(spark, folder))


# Undeclared references checked for orphans: (source table, column, row id, target table, column).
ORPHAN_CHECKS = [
    ("shipping_addresses", "customer_id", "address_id", "shop_customers", "customer_id"),
    ("product_reviews", "customer_id", "review_id", "shop_customers", "customer_id"),
    ("product_reviews", "product_id", "review_id", "products", "product_id"),
]


def orphan_reference_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose undeclared reference points at a missing customer or product."""
    tables = shop(spark, folder, ("shipping_addresses", "product_reviews", "shop_customers", "products"))
    return R.orphan_rows(tables, ORPHAN_CHECKS)


VALUE_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT customer_id AS v FROM shipping_addresses WHERE customer_id IS NOT NULL),
t AS (SELECT DISTINCT customer_id AS v FROM shop_customers WHERE customer_id IS NOT NULL),
o AS (SELECT v FROM s INTERSECT SELECT v FROM t)
SELECT (SELECT count(*) FROM s) AS source_distinct, (SELECT count(*) FROM t) AS target_distinct,
       CASE WHEN (SELECT count(*) FROM s) > 0 THEN (SELECT count(*) FROM o) END AS overlap_count,
       CASE WHEN (SELECT count(*) FROM s) > 0
            THEN round(100.0 * (SELECT count(*) FROM o) / (SELECT count(*) FROM s), 2) END AS overlap_percentage
"""

OVERLAP_MATRIX_SQL = """
WITH cols AS (
  SELECT 'shop_customers' AS t, 'customer_id' AS c, customer_id::BIGINT AS v FROM shop_customers
  UNION ALL SELECT 'products', 'product_id', product_id::BIGINT FROM products
  UNION ALL SELECT 'products', 'stock_quantity', stock_quantity::BIGINT FROM products
  UNION ALL SELECT 'shop_orders', 'order_id', order_id::BIGINT FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', customer_id::BIGINT FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'shipping_address_id', shipping_address_id::BIGINT FROM shop_orders
  UNION ALL SELECT 'order_items', 'order_item_id', order_item_id::BIGINT FROM order_items
  UNION ALL SELECT 'order_items', 'order_id', order_id::BIGINT FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', product_id::BIGINT FROM order_items
  UNION ALL SELECT 'order_items', 'quantity', quantity::BIGINT FROM order_items
  UNION ALL SELECT 'shipping_addresses', 'address_id', address_id::BIGINT FROM shipping_addresses
  UNION ALL SELECT 'shipping_addresses', 'customer_id', customer_id::BIGINT FROM shipping_addresses
  UNION ALL SELECT 'product_reviews', 'review_id', review_id::BIGINT FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'product_id', product_id::BIGINT FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'customer_id', customer_id::BIGINT FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'rating', rating::BIGINT FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'helpful_votes', helpful_votes::BIGINT FROM product_reviews
), d AS (SELECT DISTINCT t, c, v FROM cols WHERE v IS NOT NULL),
sd AS (SELECT t, c, count(*) AS n FROM d GROUP BY t, c)
SELECT a.t || '.' || a.c AS source_column_id, b.t || '.' || b.c AS target_column_id, sd.n AS source_distinct,
       count(*) AS overlap_count, round(100.0 * count(*) / sd.n, 2) AS overlap_percentage
FROM d a JOIN d b ON a.v = b.v AND a.t <> b.t JOIN sd ON sd.t = a.t AND sd.c = a.c
GROUP BY a.t, a.c, b.t, b.c, sd.n
"""

ORPHAN_REFERENCE_ROWS_SQL = """
SELECT 'shipping_addresses' AS source_table, 'customer_id' AS source_column, address_id AS row_id, customer_id AS value
FROM shipping_addresses WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'product_reviews', 'customer_id', review_id, customer_id FROM product_reviews WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'product_reviews', 'product_id', review_id, product_id FROM product_reviews WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
"""

DECLARED_FK_CHECK_SQL = """
WITH fk AS (SELECT constraint_name, table_name, column_name, ref_table_name, ref_column_name, is_enforced
            FROM key_constraints WHERE catalog_name = 'shopdb' AND schema_name = 'shop'
            AND constraint_type = 'FOREIGN KEY'),
src AS (
  SELECT 'shop_orders' AS t, 'customer_id' AS c, customer_id AS v FROM shop_orders
  UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
),
tgt AS (
  SELECT 'shop_customers' AS t, 'customer_id' AS c, customer_id AS v FROM shop_customers
  UNION ALL SELECT 'shop_orders', 'order_id', order_id FROM shop_orders
  UNION ALL SELECT 'products', 'product_id', product_id FROM products
),
j AS (
  SELECT fk.constraint_name, src.v, EXISTS (SELECT 1 FROM tgt WHERE tgt.t = fk.ref_table_name
                                             AND tgt.c = fk.ref_column_name AND tgt.v = src.v) AS hit
  FROM fk JOIN src ON src.t = fk.table_name AND src.c = fk.column_name
),
s AS (
  SELECT constraint_name, count(*) AS source_rows, count(*) FILTER (WHERE v IS NULL) AS null_rows,
         count(DISTINCT v) AS source_distinct, count(DISTINCT v) FILTER (WHERE hit) AS overlap_count,
         count(*) FILTER (WHERE v IS NOT NULL AND NOT hit) AS orphan_rows
  FROM j GROUP BY constraint_name
)
SELECT fk.constraint_name, fk.table_name AS source_table, fk.column_name AS source_column,
       fk.ref_table_name AS target_table, fk.ref_column_name AS target_column, fk.is_enforced AS constraint_enforced,
       s.source_rows, s.null_rows, s.source_distinct, s.overlap_count, s.source_distinct - s.overlap_count AS orphan_values,
       s.orphan_rows,
       CASE WHEN s.source_distinct > 0 THEN round(100.0 * s.overlap_count / s.source_distinct, 2) END AS overlap_percentage,
       s.orphan_rows = 0 AS holds
FROM fk JOIN s USING (constraint_name)
"""


FIND_FK_CANDIDATES_SQL = SHOP_KEY_CANDIDATES_SQL + """
SELECT * FROM (
  SELECT 'shop' AS source_schema, 'shop_orders' AS source_table, 'customer_id' AS source_column,
         'bigint' AS source_data_type, 'shop' AS target_schema, table_name AS target_table,
         column_name AS target_column, data_type AS target_data_type,
         coalesce(constraint_type = 'PRIMARY KEY', false) AS target_is_primary_key,
         coalesce(constraint_type IN ('PRIMARY KEY', 'UNIQUE'), false) AS target_is_unique,
         coalesce(constraint_type = 'UNIQUE', false) AS target_is_nullable,
         row_number() OVER (ORDER BY table_name, candidate_rank)::INTEGER AS candidate_order,
         count(*) OVER () AS total_found, count(*) OVER () > 100 AS was_limited,
         'schema: shop, pk_candidates_only: true' AS search_scope
  FROM ranked WHERE table_name <> 'shop_orders')
WHERE candidate_order <= 100
"""

FIND_FK_CANDIDATES_OVERLAP_SQL = SHOP_KEY_CANDIDATES_SQL + """,
ivals AS (
  SELECT 'shop_customers' AS t, 'customer_id' AS c, customer_id::BIGINT AS v FROM shop_customers
  UNION ALL SELECT 'products', 'product_id', product_id FROM products
  UNION ALL SELECT 'products', 'stock_quantity', stock_quantity FROM products
  UNION ALL SELECT 'shop_orders', 'order_id', order_id FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'shipping_address_id', shipping_address_id FROM shop_orders
  UNION ALL SELECT 'order_items', 'order_item_id', order_item_id FROM order_items
  UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
  UNION ALL SELECT 'order_items', 'quantity', quantity FROM order_items
  UNION ALL SELECT 'shipping_addresses', 'address_id', address_id FROM shipping_addresses
  UNION ALL SELECT 'shipping_addresses', 'customer_id', customer_id FROM shipping_addresses
),
src AS (SELECT DISTINCT customer_id AS v FROM product_reviews WHERE customer_id IS NOT NULL),
cand AS (
  SELECT table_name AS target_table, column_name AS target_column, data_type AS target_data_type,
         coalesce(constraint_type = 'PRIMARY KEY', false) AS target_is_primary_key,
         coalesce(constraint_type IN ('PRIMARY KEY', 'UNIQUE'), false) AS target_is_unique,
         coalesce(constraint_type = 'UNIQUE', false) AS target_is_nullable,
         row_number() OVER (ORDER BY table_name, candidate_rank)::INTEGER AS candidate_order,
         count(*) OVER () AS total_found
  FROM ranked WHERE table_name <> 'product_reviews'),
hits AS (
  SELECT cand.target_table, cand.target_column, count(DISTINCT ivals.v) AS n
  FROM cand JOIN ivals ON ivals.t = cand.target_table AND ivals.c = cand.target_column
  WHERE ivals.v IN (SELECT v FROM src) GROUP BY ALL)
SELECT cand.target_table, cand.target_column, target_data_type, target_is_primary_key, target_is_unique,
       target_is_nullable, candidate_order, (SELECT count(*) FROM src) AS source_distinct,
       CASE WHEN (SELECT count(*) FROM src) > 0 AND target_data_type IN ('int', 'bigint', 'smallint', 'tinyint')
            THEN coalesce(hits.n, 0) END AS overlap_count,
       CASE WHEN (SELECT count(*) FROM src) > 0 AND target_data_type IN ('int', 'bigint', 'smallint', 'tinyint')
            THEN round(100.0 * coalesce(hits.n, 0) / (SELECT count(*) FROM src), 2) END AS overlap_percentage,
       total_found, total_found > 100 AS was_limited, 'schema: shop, pk_candidates_only: true' AS search_scope
FROM cand LEFT JOIN hits USING (target_table, target_column)
WHERE candidate_order <= 100
"""

FK_CANDIDATES_LIMITED_SQL = "WITH " + SHOP_COLUMNS_SQL + """,
kc AS (SELECT * FROM key_constraints WHERE catalog_name = 'shopdb' AND schema_name = 'shop'),
flags AS (SELECT table_name, column_name, bool_or(constraint_type = 'PRIMARY KEY') AS pk,
                 bool_or(constraint_type IN ('PRIMARY KEY', 'UNIQUE')) AS uq FROM kc GROUP BY ALL),
cand AS (
  SELECT row_number() OVER (ORDER BY c.table_name, c.ordinal_position)::INTEGER AS candidate_order,
         c.table_name AS target_table, c.column_name AS target_column, c.data_type AS target_data_type,
         coalesce(f.pk, false) AS target_is_primary_key, coalesce(f.uq, false) AS target_is_unique,
         true AS target_is_nullable, count(*) OVER () AS total_found
  FROM cols c LEFT JOIN flags f USING (table_name, column_name) WHERE c.table_name <> 'order_items')
SELECT *, total_found > 5 AS was_limited FROM cand WHERE candidate_order <= 5
"""

DISCOVER_RELATIONSHIPS_SQL = SHOP_KEY_CANDIDATES_SQL + """,
ivals AS (
  SELECT 'shop_customers' AS t, 'customer_id' AS c, customer_id::BIGINT AS v FROM shop_customers
  UNION ALL SELECT 'products', 'product_id', product_id FROM products
  UNION ALL SELECT 'products', 'stock_quantity', stock_quantity FROM products
  UNION ALL SELECT 'shop_orders', 'order_id', order_id FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'shipping_address_id', shipping_address_id FROM shop_orders
  UNION ALL SELECT 'order_items', 'order_item_id', order_item_id FROM order_items
  UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
  UNION ALL SELECT 'order_items', 'quantity', quantity FROM order_items
  UNION ALL SELECT 'shipping_addresses', 'address_id', address_id FROM shipping_addresses
  UNION ALL SELECT 'shipping_addresses', 'customer_id', customer_id FROM shipping_addresses
  UNION ALL SELECT 'product_reviews', 'review_id', review_id FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'product_id', product_id FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'customer_id', customer_id FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'rating', rating FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'helpful_votes', helpful_votes FROM product_reviews
),
d AS (SELECT DISTINCT t, c, v FROM ivals WHERE v IS NOT NULL),
sd AS (SELECT t, c, count(*) AS n FROM d GROUP BY t, c),
tg AS (SELECT table_name AS t, column_name AS c FROM ranked WHERE data_type IN ('int', 'bigint', 'smallint', 'tinyint')),
fk AS (SELECT DISTINCT table_name, column_name, ref_table_name, ref_column_name FROM key_constraints
       WHERE constraint_type = 'FOREIGN KEY'),
pairs AS (
  SELECT a.t AS source_table, a.c AS source_column, b.t AS target_table, b.c AS target_column, count(*) AS overlap_count
  FROM d a JOIN d b ON a.v = b.v AND a.t <> b.t JOIN tg ON tg.t = b.t AND tg.c = b.c
  GROUP BY ALL)
SELECT p.source_table, p.source_column, p.target_table, p.target_column, sd.n AS source_distinct, p.overlap_count,
       round(100.0 * p.overlap_count / sd.n, 2) AS overlap_percentage, fk.table_name IS NOT NULL AS is_declared,
       substr(sha256(p.source_table || '.' || p.source_column || ':' || p.target_table || '.' || p.target_column), 1, 16)
         AS relationship_id
FROM pairs p JOIN sd ON sd.t = p.source_table AND sd.c = p.source_column
LEFT JOIN fk ON fk.table_name = p.source_table AND fk.column_name = p.source_column
  AND fk.ref_table_name = p.target_table AND fk.ref_column_name = p.target_column
"""
