"""Primary-key discovery over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.types import KEY_TYPES, is_integral
from tablescope.operators import keys as K
from tablescope.operators.composite import composite_keys
from tablescope.operators.profile import column_refs, profile
from tablescope.plans.common import fresh_dir, result_dir, shop, shop_constraints
from tablescope.sources.tables import CATALOG_TABLES, SHOP_TABLES

CANDIDATE_COLUMNS = [
    "column_name",
    "data_type",
    "is_constraint_backed",
    "constraint_type",
    "is_unique",
    "is_non_null",
    "is_pk_type",
    "constraint_enforced",
    "key_column_count",
    "candidate_rank",
]


def find_pk_candidates(spark: SparkSession, folder: str, table: str = "products") -> DataFrame:
    """Key candidates of one table: declared PK, declared UNIQUE, then observed unique non-null keys."""
    tables = shop(spark, folder, (table,))
    return K.pk_candidates(spark, tables, shop_constraints(spark, folder)).select(*CANDIDATE_COLUMNS)


def pk_candidates_all_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Key candidates of every shop table in one job, written as a table keyed by (table, column).

    Each run writes a new folder under ``output`` (by default in the shared folder).
    """
    tables = shop(spark, folder)
    cands = K.pk_candidates(spark, tables, shop_constraints(spark, folder)).select("table_name", *CANDIDATE_COLUMNS)
    location = fresh_dir(output or result_dir(spark, "pk_candidates", folder))
    cands.repartition(1).sortWithinPartitions("table_name", "column_name").write.parquet(location)
    return spark.read.schema(cands.schema).parquet(location)


def find_composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Minimal keys of two or more columns in the shop and catalog tables."""
    return composite_keys(spark, shop(spark, folder, (*SHOP_TABLES, *CATALOG_TABLES)))


def uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the non-null values of every integer shop column are all distinct."""
    tables = shop(spark, folder)
    cols = {t: [r.name for r in column_refs(t, df) if is_integral(r.dtype)] for t, df in tables.items()}
    p = profile({t: tables[t] for t in cols if cols[t]}, cols, blocks=frozenset())
    return p.select(
        "table_name",
        "column_name",
        F.col("non_null_count").alias("non_null_rows"),
        "distinct_count",
        ((F.col("distinct_count") == F.col("non_null_count")) & (F.col("non_null_count") > 0)).alias("is_unique"),
        (F.col("null_count") > 0).alias("has_nulls"),
    )


def declared_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Declared PK and UNIQUE shop columns as key candidates, from metadata only."""
    tables = shop(spark, folder)
    inv = K.schema_inventory(spark, tables)
    return K.declared_key_candidates(shop_constraints(spark, folder), inv).select(
        "table_name",
        "column_name",
        "data_type",
        "constraint_type",
        "constraint_name",
        "is_unique",
        "is_non_null",
        "is_pk_type",
        "constraint_enforced",
        "key_column_count",
    )


def structural_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Undeclared integer shop columns whose data would make them a primary key."""
    tables = shop(spark, folder)
    return K.structural_key_candidates(spark, tables, shop_constraints(spark, folder), KEY_TYPES).select(
        "table_name", "column_name", "data_type", "non_null_rows"
    )


def structural_keys_any_type(spark: SparkSession, folder: str) -> DataFrame:
    """Undeclared single-column keys of any scalar type (key-type filter off)."""
    tables = shop(spark, folder)
    return K.structural_key_candidates(spark, tables, shop_constraints(spark, folder), []).select(
        "table_name", "column_name", "data_type", "is_pk_type", "non_null_rows"
    )


def declared_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each declared PK and UNIQUE column checked against its data: nulls, repeats, holds."""
    return K.declared_key_check(spark, shop(spark, folder), shop_constraints(spark, folder))


def fk_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Structural facts of every key candidate as a reference target."""
    tables = shop(spark, folder)
    c = K.pk_candidates(spark, tables, shop_constraints(spark, folder))
    return c.select(
        "table_name",
        "column_name",
        "data_type",
        F.coalesce(F.col("constraint_type") == K.PK, F.lit(False)).alias("is_primary_key"),
        F.coalesce(F.col("constraint_type").isin(K.PK, K.UNIQUE), F.lit(False)).alias("is_unique"),
        F.coalesce(F.col("constraint_type") == K.UNIQUE, F.lit(False)).alias("is_nullable"),
    )


UNIQUENESS_SQL = """
WITH v AS (
  SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(customer_id) AS nn,
         count(DISTINCT customer_id) AS d, count(*) AS n FROM shop_customers
  UNION ALL SELECT 'products', 'product_id', count(product_id), count(DISTINCT product_id), count(*) FROM products
  UNION ALL SELECT 'products', 'stock_quantity', count(stock_quantity), count(DISTINCT stock_quantity), count(*) FROM products
  UNION ALL SELECT 'shop_orders', 'order_id', count(order_id), count(DISTINCT order_id), count(*) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', count(customer_id), count(DISTINCT customer_id), count(*) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'shipping_address_id', count(shipping_address_id), count(DISTINCT shipping_address_id),
                   count(*) FROM shop_orders
  UNION ALL SELECT 'order_items', 'order_item_id', count(order_item_id), count(DISTINCT order_item_id), count(*) FROM order_items
  UNION ALL SELECT 'order_items', 'order_id', count(order_id), count(DISTINCT order_id), count(*) FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', count(product_id), count(DISTINCT product_id), count(*) FROM order_items
  UNION ALL SELECT 'order_items', 'quantity', count(quantity), count(DISTINCT quantity), count(*) FROM order_items
  UNION ALL SELECT 'shipping_addresses', 'address_id', count(address_id), count(DISTINCT address_id), count(*) FROM shipping_addresses
  UNION ALL SELECT 'shipping_addresses', 'customer_id', count(customer_id), count(DISTINCT customer_id), count(*)
                   FROM shipping_addresses
  UNION ALL SELECT 'product_reviews', 'review_id', count(review_id), count(DISTINCT review_id), count(*) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'product_id', count(product_id), count(DISTINCT product_id), count(*) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'customer_id', count(customer_id), count(DISTINCT customer_id), count(*) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'rating', count(rating), count(DISTINCT rating), count(*) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'helpful_votes', count(helpful_votes), count(DISTINCT helpful_votes), count(*)
                   FROM product_reviews
)
SELECT table_name, column_name, nn AS non_null_rows, d AS distinct_count, (d = nn AND nn > 0) AS is_unique,
       (n > nn) AS has_nulls
FROM v
"""

DECLARED_KEY_CHECK_SQL = """
WITH kc AS (SELECT table_name, column_name, constraint_type, is_enforced FROM key_constraints
            WHERE catalog_name = 'shopdb' AND schema_name = 'shop' AND constraint_type IN ('PRIMARY KEY', 'UNIQUE')),
f AS (
  SELECT 'shop_customers' AS t, 'customer_id' AS c, customer_id::VARCHAR AS v FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'email', email FROM shop_customers
  UNION ALL SELECT 'products', 'product_id', product_id::VARCHAR FROM products
  UNION ALL SELECT 'products', 'sku', sku FROM products
  UNION ALL SELECT 'shop_orders', 'order_id', order_id::VARCHAR FROM shop_orders
  UNION ALL SELECT 'order_items', 'order_item_id', order_item_id::VARCHAR FROM order_items
  UNION ALL SELECT 'shipping_addresses', 'address_id', address_id::VARCHAR FROM shipping_addresses
  UNION ALL SELECT 'product_reviews', 'review_id', review_id::VARCHAR FROM product_reviews
),
freq AS (SELECT t, c, v, count(*) AS n FROM f GROUP BY ALL),
s AS (SELECT t, c, sum(n) AS total_rows, coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS null_count,
             count(v) AS distinct_count, count(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS repeated_values
      FROM freq GROUP BY t, c)
SELECT kc.table_name, kc.column_name, kc.constraint_type, kc.is_enforced AS constraint_enforced, s.total_rows,
       s.null_count, s.repeated_values, s.total_rows - s.null_count - s.distinct_count AS excess_rows,
       s.repeated_values = 0 AND (kc.constraint_type <> 'PRIMARY KEY' OR s.null_count = 0) AS holds
FROM kc JOIN s ON s.t = kc.table_name AND s.c = kc.column_name
"""

STRUCTURAL_KEY_CANDIDATES_SQL = """
WITH v AS (
  SELECT 'products' AS table_name, 'stock_quantity' AS column_name, 'int' AS data_type, count(*) AS n,
         count(stock_quantity) AS nn, count(DISTINCT stock_quantity) AS d FROM products
  UNION ALL SELECT 'shop_orders', 'customer_id', 'bigint', count(*), count(customer_id), count(DISTINCT customer_id) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'shipping_address_id', 'bigint', count(*), count(shipping_address_id),
                   count(DISTINCT shipping_address_id) FROM shop_orders
  UNION ALL SELECT 'order_items', 'quantity', 'int', count(*), count(quantity), count(DISTINCT quantity) FROM order_items
  UNION ALL SELECT 'shipping_addresses', 'customer_id', 'bigint', count(*), count(customer_id),
                   count(DISTINCT customer_id) FROM shipping_addresses
  UNION ALL SELECT 'product_reviews', 'product_id', 'bigint', count(*), count(product_id), count(DISTINCT product_id)
                   FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'customer_id', 'bigint', count(*), count(customer_id),
                   count(DISTINCT customer_id) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'rating', 'int', count(*), count(rating), count(DISTINCT rating) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'helpful_votes', 'int', count(*), count(helpful_votes),
                   count(DISTINCT helpful_votes) FROM product_reviews
  UNION ALL SELECT 'order_items', 'order_id', 'bigint', count(*), count(order_id), count(DISTINCT order_id) FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', 'bigint', count(*), count(product_id), count(DISTINCT product_id) FROM order_items
)
SELECT table_name, column_name, data_type, n AS non_null_rows FROM v
WHERE n > 0 AND nn = n AND d = n
  AND NOT EXISTS (SELECT 1 FROM key_constraints k WHERE k.catalog_name = 'shopdb' AND k.schema_name = 'shop'
                  AND k.constraint_type IN ('PRIMARY KEY', 'UNIQUE') AND k.table_name = v.table_name
                  AND k.column_name = v.column_name)
"""

FIND_PK_CANDIDATES_SQL = """
WITH kc AS (SELECT * FROM key_constraints WHERE catalog_name = 'shopdb' AND schema_name = 'shop'
            AND table_name = 'products' AND constraint_type IN ('PRIMARY KEY', 'UNIQUE')),
cols AS (SELECT * FROM (VALUES ('product_id', 1, 'bigint'), ('sku', 2, 'string'), ('stock_quantity', 7, 'int'))
         AS c(column_name, ordinal_position, data_type)),
sizes AS (SELECT constraint_name, count(*) AS key_column_count FROM kc GROUP BY constraint_name),
declared AS (
  SELECT c.column_name, c.data_type, true AS is_constraint_backed, kc.constraint_type, true AS is_unique,
         kc.constraint_type = 'PRIMARY KEY' AS is_non_null, c.data_type IN ('int', 'bigint', 'smallint', 'tinyint') AS is_pk_type,
         kc.is_enforced AS constraint_enforced, s.key_column_count::INTEGER AS key_column_count,
         CASE WHEN kc.constraint_type = 'PRIMARY KEY' THEN 0 ELSE 1 END AS grp, c.ordinal_position
  FROM kc JOIN cols c USING (column_name) JOIN sizes s USING (constraint_name)),
sq AS (SELECT count(*) AS n, count(stock_quantity) AS nn, count(DISTINCT stock_quantity) AS d FROM products),
structural AS (
  SELECT 'stock_quantity' AS column_name, 'int' AS data_type, false AS is_constraint_backed,
         NULL::VARCHAR AS constraint_type, true AS is_unique, true AS is_non_null, true AS is_pk_type,
         NULL::BOOLEAN AS constraint_enforced, 1 AS key_column_count, 2 AS grp, 7 AS ordinal_position
  FROM sq WHERE n > 0 AND nn = n AND d = n
    AND 'stock_quantity' NOT IN (SELECT column_name FROM kc)),
allc AS (SELECT * FROM declared UNION ALL SELECT * FROM structural)
SELECT column_name, data_type, is_constraint_backed, constraint_type, is_unique, is_non_null, is_pk_type,
       constraint_enforced, key_column_count,
       row_number() OVER (ORDER BY grp, ordinal_position)::INTEGER AS candidate_rank
FROM allc
"""


# The shop's columns with their positions and Spark type texts, for the SQL statements below.
SHOP_COLUMNS_SQL = """
cols(table_name, column_name, ordinal_position, data_type) AS (VALUES
  ('shop_customers', 'customer_id', 1, 'bigint'), ('shop_customers', 'email', 2, 'string'),
  ('shop_customers', 'first_name', 3, 'string'), ('shop_customers', 'last_name', 4, 'string'),
  ('shop_customers', 'phone', 5, 'string'), ('shop_customers', 'created_at', 6, 'timestamp_ntz'),
  ('shop_customers', 'birth_date', 7, 'date'), ('shop_customers', 'loyalty_tier', 8, 'string'),
  ('shop_customers', 'country', 9, 'string'), ('shop_customers', 'is_active', 10, 'boolean'),
  ('shop_customers', 'credit_limit', 11, 'decimal(12,2)'), ('products', 'product_id', 1, 'bigint'),
  ('products', 'sku', 2, 'string'), ('products', 'name', 3, 'string'), ('products', 'category', 4, 'string'),
  ('products', 'category_code', 5, 'string'), ('products', 'price', 6, 'decimal(10,2)'),
  ('products', 'stock_quantity', 7, 'int'), ('products', 'weight_kg', 8, 'double'),
  ('products', 'tags', 9, 'array<string>'),
  ('products', 'dimensions', 10, 'struct<length_cm:double,width_cm:double,height_cm:double>'),
  ('products', 'thumbnail', 11, 'binary'), ('products', 'created_at', 12, 'timestamp_ntz'),
  ('products', 'discontinued_on', 13, 'date'), ('shop_orders', 'order_id', 1, 'bigint'),
  ('shop_orders', 'customer_id', 2, 'bigint'), ('shop_orders', 'order_date', 3, 'timestamp_ntz'),
  ('shop_orders', 'status', 4, 'string'), ('shop_orders', 'total_amount', 5, 'decimal(10,2)'),
  ('shop_orders', 'currency', 6, 'string'), ('shop_orders', 'shipping_address_id', 7, 'bigint'),
  ('shop_orders', 'coupon_code', 8, 'string'), ('shop_orders', 'notes', 9, 'string'),
  ('order_items', 'order_item_id', 1, 'bigint'), ('order_items', 'order_id', 2, 'bigint'),
  ('order_items', 'product_id', 3, 'bigint'), ('order_items', 'quantity', 4, 'int'),
  ('order_items', 'unit_price', 5, 'decimal(10,2)'), ('order_items', 'discount', 6, 'double'),
  ('shipping_addresses', 'address_id', 1, 'bigint'), ('shipping_addresses', 'customer_id', 2, 'bigint'),
  ('shipping_addresses', 'street', 3, 'string'), ('shipping_addresses', 'city', 4, 'string'),
  ('shipping_addresses', 'postal_code', 5, 'string'), ('shipping_addresses', 'country', 6, 'string'),
  ('shipping_addresses', 'is_default', 7, 'boolean'), ('product_reviews', 'review_id', 1, 'bigint'),
  ('product_reviews', 'product_id', 2, 'bigint'), ('product_reviews', 'customer_id', 3, 'bigint'),
  ('product_reviews', 'rating', 4, 'int'), ('product_reviews', 'title', 5, 'string'),
  ('product_reviews', 'review_text', 6, 'string'), ('product_reviews', 'created_at', 7, 'timestamp_ntz'),
  ('product_reviews', 'helpful_votes', 8, 'int')
)"""

# Counts of every integer shop column: rows, non-null rows, distinct non-null values.
SHOP_INTEGER_FACTS_SQL = """
facts AS (
  SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) AS n, count(customer_id) AS nn,
         count(DISTINCT customer_id) AS d FROM shop_customers
  UNION ALL SELECT 'products', 'product_id', count(*), count(product_id), count(DISTINCT product_id) FROM products
  UNION ALL SELECT 'products', 'stock_quantity', count(*), count(stock_quantity), count(DISTINCT stock_quantity) FROM products
  UNION ALL SELECT 'shop_orders', 'order_id', count(*), count(order_id), count(DISTINCT order_id) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', count(*), count(customer_id), count(DISTINCT customer_id) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'shipping_address_id', count(*), count(shipping_address_id),
                   count(DISTINCT shipping_address_id) FROM shop_orders
  UNION ALL SELECT 'order_items', 'order_item_id', count(*), count(order_item_id), count(DISTINCT order_item_id) FROM order_items
  UNION ALL SELECT 'order_items', 'order_id', count(*), count(order_id), count(DISTINCT order_id) FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', count(*), count(product_id), count(DISTINCT product_id) FROM order_items
  UNION ALL SELECT 'order_items', 'quantity', count(*), count(quantity), count(DISTINCT quantity) FROM order_items
  UNION ALL SELECT 'shipping_addresses', 'address_id', count(*), count(address_id), count(DISTINCT address_id)
                   FROM shipping_addresses
  UNION ALL SELECT 'shipping_addresses', 'customer_id', count(*), count(customer_id), count(DISTINCT customer_id)
                   FROM shipping_addresses
  UNION ALL SELECT 'product_reviews', 'review_id', count(*), count(review_id), count(DISTINCT review_id) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'product_id', count(*), count(product_id), count(DISTINCT product_id) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'customer_id', count(*), count(customer_id), count(DISTINCT customer_id)
                   FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'rating', count(*), count(rating), count(DISTINCT rating) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'helpful_votes', count(*), count(helpful_votes), count(DISTINCT helpful_votes)
                   FROM product_reviews
)"""

# Key candidates of every shop table: declared PK, declared UNIQUE, then structural integer keys.
SHOP_KEY_CANDIDATES_SQL = "WITH " + SHOP_COLUMNS_SQL + ",\n" + SHOP_INTEGER_FACTS_SQL + """,
kc AS (SELECT * FROM key_constraints WHERE catalog_name = 'shopdb' AND schema_name = 'shop'),
sizes AS (SELECT table_name, constraint_name, count(*) AS key_column_count FROM kc
          WHERE constraint_type IN ('PRIMARY KEY', 'UNIQUE') GROUP BY ALL),
declared AS (
  SELECT c.table_name, c.column_name, c.ordinal_position, c.data_type, true AS is_constraint_backed,
         kc.constraint_type, kc.constraint_name, true AS is_unique, kc.constraint_type = 'PRIMARY KEY' AS is_non_null,
         c.data_type IN ('int', 'bigint', 'smallint', 'tinyint') AS is_pk_type, kc.is_enforced AS constraint_enforced,
         s.key_column_count::INTEGER AS key_column_count,
         row_number() OVER (PARTITION BY c.table_name, c.column_name
                            ORDER BY CASE WHEN kc.constraint_type = 'PRIMARY KEY' THEN 0 ELSE 1 END,
                                     kc.constraint_name, kc.key_ordinal) AS pick
  FROM kc JOIN sizes s USING (table_name, constraint_name) JOIN cols c USING (table_name, column_name)
  WHERE kc.constraint_type IN ('PRIMARY KEY', 'UNIQUE')),
structural AS (
  SELECT c.table_name, c.column_name, c.ordinal_position, c.data_type, false AS is_constraint_backed,
         NULL::VARCHAR AS constraint_type, NULL::VARCHAR AS constraint_name, true AS is_unique, true AS is_non_null,
         true AS is_pk_type, NULL::BOOLEAN AS constraint_enforced, 1 AS key_column_count, 1 AS pick
  FROM facts f JOIN cols c USING (table_name, column_name)
  WHERE f.n > 0 AND f.nn = f.n AND f.d = f.n
    AND NOT EXISTS (SELECT 1 FROM declared d WHERE d.table_name = f.table_name AND d.column_name = f.column_name)),
ranked AS (
  SELECT * EXCLUDE (pick),
         row_number() OVER (PARTITION BY table_name
                            ORDER BY CASE constraint_type WHEN 'PRIMARY KEY' THEN 0 WHEN 'UNIQUE' THEN 1 ELSE 2 END,
                                     ordinal_position)::INTEGER AS candidate_rank
  FROM (SELECT * FROM declared WHERE pick = 1 UNION ALL SELECT * FROM structural))
"""

PK_CANDIDATES_ALL_TABLES_SQL = SHOP_KEY_CANDIDATES_SQL + """
SELECT table_name, column_name, data_type, is_constraint_backed, constraint_type, is_unique, is_non_null, is_pk_type,
       constraint_enforced, key_column_count, candidate_rank
FROM ranked
"""

FK_METADATA_SQL = SHOP_KEY_CANDIDATES_SQL + """
SELECT table_name, column_name, data_type, coalesce(constraint_type = 'PRIMARY KEY', false) AS is_primary_key,
       coalesce(constraint_type IN ('PRIMARY KEY', 'UNIQUE'), false) AS is_unique,
       coalesce(constraint_type = 'UNIQUE', false) AS is_nullable
FROM ranked
"""

DECLARED_KEY_CANDIDATES_SQL = SHOP_KEY_CANDIDATES_SQL + """
SELECT table_name, column_name, data_type, constraint_type, constraint_name, is_unique, is_non_null, is_pk_type,
       constraint_enforced, key_column_count
FROM ranked WHERE is_constraint_backed
"""


# Rows, non-null rows and distinct non-null values of every scalar shop column.
SHOP_SCALAR_FACTS_SQL = """
facts AS (
  SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) AS n, count(customer_id) AS nn, count(DISTINCT customer_id) AS d FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'email', 'string', count(*), count(email), count(DISTINCT email) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'first_name', 'string', count(*), count(first_name), count(DISTINCT first_name) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'last_name', 'string', count(*), count(last_name), count(DISTINCT last_name) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'phone', 'string', count(*), count(phone), count(DISTINCT phone) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'created_at', 'timestamp_ntz', count(*), count(created_at), count(DISTINCT created_at) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'birth_date', 'date', count(*), count(birth_date), count(DISTINCT birth_date) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'loyalty_tier', 'string', count(*), count(loyalty_tier), count(DISTINCT loyalty_tier) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'country', 'string', count(*), count(country), count(DISTINCT country) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'is_active', 'boolean', count(*), count(is_active), count(DISTINCT is_active) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'credit_limit', 'decimal(12,2)', count(*), count(credit_limit), count(DISTINCT credit_limit) FROM shop_customers
  UNION ALL SELECT 'products', 'product_id', 'bigint', count(*), count(product_id), count(DISTINCT product_id) FROM products
  UNION ALL SELECT 'products', 'sku', 'string', count(*), count(sku), count(DISTINCT sku) FROM products
  UNION ALL SELECT 'products', 'name', 'string', count(*), count(name), count(DISTINCT name) FROM products
  UNION ALL SELECT 'products', 'category', 'string', count(*), count(category), count(DISTINCT category) FROM products
  UNION ALL SELECT 'products', 'category_code', 'string', count(*), count(category_code), count(DISTINCT category_code) FROM products
  UNION ALL SELECT 'products', 'price', 'decimal(10,2)', count(*), count(price), count(DISTINCT price) FROM products
  UNION ALL SELECT 'products', 'stock_quantity', 'int', count(*), count(stock_quantity), count(DISTINCT stock_quantity) FROM products
  UNION ALL SELECT 'products', 'weight_kg', 'double', count(*), count(weight_kg), count(DISTINCT CASE WHEN weight_kg = 0 THEN 0.0 ELSE weight_kg END) FROM products
  UNION ALL SELECT 'products', 'thumbnail', 'binary', count(*), count(thumbnail), count(DISTINCT thumbnail) FROM products
  UNION ALL SELECT 'products', 'created_at', 'timestamp_ntz', count(*), count(created_at), count(DISTINCT created_at) FROM products
  UNION ALL SELECT 'products', 'discontinued_on', 'date', count(*), count(discontinued_on), count(DISTINCT discontinued_on) FROM products
  UNION ALL SELECT 'shop_orders', 'order_id', 'bigint', count(*), count(order_id), count(DISTINCT order_id) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', 'bigint', count(*), count(customer_id), count(DISTINCT customer_id) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_date', 'timestamp_ntz', count(*), count(order_date), count(DISTINCT order_date) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'status', 'string', count(*), count(status), count(DISTINCT status) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'total_amount', 'decimal(10,2)', count(*), count(total_amount), count(DISTINCT total_amount) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'currency', 'string', count(*), count(currency), count(DISTINCT currency) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'shipping_address_id', 'bigint', count(*), count(shipping_address_id), count(DISTINCT shipping_address_id) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'coupon_code', 'string', count(*), count(coupon_code), count(DISTINCT coupon_code) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'notes', 'string', count(*), count(notes), count(DISTINCT notes) FROM shop_orders
  UNION ALL SELECT 'order_items', 'order_item_id', 'bigint', count(*), count(order_item_id), count(DISTINCT order_item_id) FROM order_items
  UNION ALL SELECT 'order_items', 'order_id', 'bigint', count(*), count(order_id), count(DISTINCT order_id) FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', 'bigint', count(*), count(product_id), count(DISTINCT product_id) FROM order_items
  UNION ALL SELECT 'order_items', 'quantity', 'int', count(*), count(quantity), count(DISTINCT quantity) FROM order_items
  UNION ALL SELECT 'order_items', 'unit_price', 'decimal(10,2)', count(*), count(unit_price), count(DISTINCT unit_price) FROM order_items
  UNION ALL SELECT 'order_items', 'discount', 'double', count(*), count(discount), count(DISTINCT CASE WHEN discount = 0 THEN 0.0 ELSE discount END) FROM order_items
  UNION ALL SELECT 'shipping_addresses', 'address_id', 'bigint', count(*), count(address_id), count(DISTINCT address_id) FROM shipping_addresses
  UNION ALL SELECT 'shipping_addresses', 'customer_id', 'bigint', count(*), count(customer_id), count(DISTINCT customer_id) FROM shipping_addresses
  UNION ALL SELECT 'shipping_addresses', 'street', 'string', count(*), count(street), count(DISTINCT street) FROM shipping_addresses
  UNION ALL SELECT 'shipping_addresses', 'city', 'string', count(*), count(city), count(DISTINCT city) FROM shipping_addresses
  UNION ALL SELECT 'shipping_addresses', 'postal_code', 'string', count(*), count(postal_code), count(DISTINCT postal_code) FROM shipping_addresses
  UNION ALL SELECT 'shipping_addresses', 'country', 'string', count(*), count(country), count(DISTINCT country) FROM shipping_addresses
  UNION ALL SELECT 'shipping_addresses', 'is_default', 'boolean', count(*), count(is_default), count(DISTINCT is_default) FROM shipping_addresses
  UNION ALL SELECT 'product_reviews', 'review_id', 'bigint', count(*), count(review_id), count(DISTINCT review_id) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'product_id', 'bigint', count(*), count(product_id), count(DISTINCT product_id) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'customer_id', 'bigint', count(*), count(customer_id), count(DISTINCT customer_id) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'rating', 'int', count(*), count(rating), count(DISTINCT rating) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'title', 'string', count(*), count(title), count(DISTINCT title) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'review_text', 'string', count(*), count(review_text), count(DISTINCT review_text) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'created_at', 'timestamp_ntz', count(*), count(created_at), count(DISTINCT created_at) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'helpful_votes', 'int', count(*), count(helpful_votes), count(DISTINCT helpful_votes) FROM product_reviews
)"""

STRUCTURAL_KEYS_ANY_TYPE_SQL = "WITH " + SHOP_SCALAR_FACTS_SQL + """
SELECT table_name, column_name, data_type, data_type IN ('int', 'bigint', 'smallint', 'tinyint') AS is_pk_type,
       n AS non_null_rows
FROM facts f
WHERE n > 0 AND nn = n AND d = n
  AND NOT EXISTS (SELECT 1 FROM key_constraints k WHERE k.catalog_name = 'shopdb' AND k.schema_name = 'shop'
                  AND k.constraint_type IN ('PRIMARY KEY', 'UNIQUE') AND k.table_name = f.table_name
                  AND k.column_name = f.column_name)
"""
