"""Samples and display shaping of the shop tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions import shaping as S
from tablescope.operators import sampling as SM
from tablescope.plans.common import shop
from tablescope.sources.tables import read_table


def sample_top(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n orders with the smallest order_id, values unchanged."""
    return SM.sample_top(read_table(spark, folder, "shop_orders"), n, ["order_id"])


def sample_random(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable random sample of exactly n orders."""
    return SM.sample_random(read_table(spark, folder, "shop_orders"), n, seed, ["order_id"])


def sample_modulo(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """n evenly spaced orders in order_id order, with their row number."""
    return SM.sample_modulo(read_table(spark, folder, "shop_orders"), n, ["order_id"], key_is_unique=True)


def sample_tablesample(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """About n order items by a Bernoulli draw, with the method used."""
    rows, method = SM.sample_tablesample(read_table(spark, folder, "order_items"), n, seed)
    return rows.withColumn("method", F.lit(method))


def sample_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Columns requested as 'EMAIL', 'Customer_ID' for the first 5 customers, under their real names."""
    df = read_table(spark, folder, "shop_customers")
    return SM.sample_projection(df, ["EMAIL", "Customer_ID"], 5, ["customer_id"], "shop_customers")


def sample_summary(spark: SparkSession, folder: str, n: int = 1000, limit: int = 1000) -> DataFrame:
    """Method, rows returned and cut columns of a top-n sample of the reviews."""
    S.check_text_limit(limit)
    rows = SM.sample_top(read_table(spark, folder, "product_reviews"), n, ["review_id"])
    return SM.sample_summary(rows, "top", limit)


def shape_text(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """Review texts cut for display at ``limit`` code points, with the original length appended."""
    S.check_text_limit(limit)
    text, flag = S.shape_text(F.col("review_text"), limit)
    return read_table(spark, folder, "product_reviews").select("review_id", text.alias("review_text"), flag.alias("was_truncated"))


def shape_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Product thumbnails as short hexadecimal previews with their byte length."""
    text, flag = S.shape_binary(F.col("thumbnail"))
    return read_table(spark, folder, "products").select("product_id", text.alias("thumbnail"), flag.alias("was_truncated"))


def shape_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """Customer timestamps and dates as ISO 8601 text."""
    df = read_table(spark, folder, "shop_customers")
    return df.select(
        "customer_id",
        S.shape_value(F.col("created_at"), df.schema["created_at"].dataType, 1000)[0].alias("created_at"),
        S.shape_value(F.col("birth_date"), df.schema["birth_date"].dataType, 1000)[0].alias("birth_date"),
    )


def shape_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Order amounts as doubles."""
    df = read_table(spark, folder, "shop_orders")
    v, flag = S.shape_value(F.col("total_amount"), df.schema["total_amount"].dataType, 1000)
    return df.select("order_id", v.alias("total_amount"), flag.alias("was_truncated"))


def shape_nested(spark: SparkSession, folder: str, limit: int = 3) -> DataFrame:
    """Tags and dimensions of products shaped element by element (short limit to show cuts)."""
    df = read_table(spark, folder, "products")
    tags, tag_flag = S.shape_value(F.col("tags"), df.schema["tags"].dataType, limit)
    dims, dim_flag = S.shape_value(F.col("dimensions"), df.schema["dimensions"].dataType, limit)
    return df.select("product_id", tags.alias("tags"), dims.alias("dimensions"), (tag_flag | dim_flag).alias("was_truncated"))


def truncated_columns(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """Columns of products, reviews and orders holding a value display shaping would cut."""
    S.check_text_limit(limit)
    tables = shop(spark, folder, ("products", "product_reviews", "shop_orders"))
    frames = []
    for t, df in tables.items():
        names = SM.truncated_column_names(df, limit)
        frames.append(df.agg(names.alias("_cols")).select(F.lit(t).alias("table_name"), F.explode("_cols").alias("column_name")))
    return reduce(lambda a, b: a.unionByName(b), frames)


SAMPLE_TOP_SQL = "SELECT * FROM shop_orders ORDER BY order_id LIMIT 5"

SAMPLE_MODULO_SQL = """
WITH n AS (SELECT *, row_number() OVER (ORDER BY order_id) AS row_number FROM shop_orders),
s AS (SELECT greatest(count(*) // 100, 1) AS stride FROM shop_orders)
SELECT n.row_number, n.* EXCLUDE (row_number) FROM n, s
WHERE n.row_number % s.stride = 0 AND n.row_number <= 100 * s.stride
"""

SAMPLE_PROJECTION_SQL = "SELECT email, customer_id FROM shop_customers ORDER BY customer_id LIMIT 5"

SHAPE_TEXT_SQL = """
SELECT review_id,
       CASE WHEN length(review_text) > 1000
            THEN substr(review_text, 1, 1000) || '... (' || length(review_text) || ' chars total)'
            ELSE review_text END AS review_text,
       coalesce(length(review_text) > 1000, false) AS was_truncated
FROM product_reviews
"""

SHAPE_BINARY_SQL = """
SELECT product_id,
       CASE WHEN thumbnail IS NULL THEN NULL
            WHEN octet_length(thumbnail) <= 32 THEN '<binary: ' || lower(hex(thumbnail)) || ' (' || octet_length(thumbnail) || ' bytes)>'
            ELSE '<binary: ' || lower(hex(thumbnail[1:32])) || '... (' || octet_length(thumbnail) || ' bytes)>' END AS thumbnail,
       thumbnail IS NOT NULL AS was_truncated
FROM products
"""

SHAPE_DECIMAL_SQL = "SELECT order_id, total_amount::DOUBLE AS total_amount, false AS was_truncated FROM shop_orders"

SAMPLE_SUMMARY_SQL = """
WITH s AS (SELECT * FROM product_reviews ORDER BY review_id LIMIT 1000)
SELECT 'top' AS method, count(*) AS rows_returned,
       list_filter([CASE WHEN bool_or(length(title) > 1000) THEN 'title' END,
                    CASE WHEN bool_or(length(review_text) > 1000) THEN 'review_text' END], lambda x: x IS NOT NULL)
         AS truncated_columns
FROM s
"""


SHAPE_TEMPORAL_SQL = """
SELECT customer_id,
       regexp_replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '') AS created_at,
       strftime(birth_date, '%Y-%m-%d') AS birth_date
FROM shop_customers
"""

TRUNCATED_COLUMNS_SQL = """
SELECT table_name, column_name FROM (
  SELECT 'products' AS table_name, 'sku' AS column_name, bool_or(length(sku) > 1000) AS cut FROM products
  UNION ALL SELECT 'products', 'name', bool_or(length(name) > 1000) FROM products
  UNION ALL SELECT 'products', 'category', bool_or(length(category) > 1000) FROM products
  UNION ALL SELECT 'products', 'category_code', bool_or(length(category_code) > 1000) FROM products
  UNION ALL SELECT 'products', 'tags', bool_or(list_bool_or(list_transform(tags, lambda x: length(x) > 1000))) FROM products
  UNION ALL SELECT 'products', 'thumbnail', bool_or(thumbnail IS NOT NULL) FROM products
  UNION ALL SELECT 'product_reviews', 'title', bool_or(length(title) > 1000) FROM product_reviews
  UNION ALL SELECT 'product_reviews', 'review_text', bool_or(length(review_text) > 1000) FROM product_reviews
  UNION ALL SELECT 'shop_orders', 'status', bool_or(length(status) > 1000) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'currency', bool_or(length(currency) > 1000) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'coupon_code', bool_or(length(coupon_code) > 1000) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'notes', bool_or(length(notes) > 1000) FROM shop_orders
) WHERE cut
"""

SHAPE_TEXT_STREAM_SQL = SHAPE_TEXT_SQL

SHAPE_NESTED_SQL = """
SELECT product_id,
       list_transform(tags, lambda x: CASE WHEN length(x) > 3 THEN substr(x, 1, 3) || '... (' || length(x) || ' chars total)'
                                           ELSE x END) AS tags,
       dimensions,
       coalesce(list_bool_or(list_transform(tags, lambda x: length(x) > 3)), false) AS was_truncated
FROM products
"""
