"""Column profiles of the shop tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.types import category as type_category
from tablescope.operators import profile as P
from tablescope.operators.catalog_stats import stats_profile
from tablescope.operators.changes import compare_periods
from tablescope.plans.common import fresh_dir, result_dir, shop
from tablescope.session import path_join
from tablescope.sources.tables import SHOP_TABLES, read_table, read_tables, try_read_tables

PROFILE_COLUMNS = [
    "column_name",
    "ordinal_position",
    "data_type",
    "category",
    "total_rows",
    "distinct_count",
    "null_count",
    "null_percentage",
    "min_value",
    "max_value",
    "mean_value",
    "std_dev",
    "min_date",
    "max_date",
    "date_range_days",
    "has_time_component",
    "min_length",
    "max_length",
    "avg_length",
    "top_values",
]


def profile_table_columns(spark: SparkSession, folder: str, table: str = "shop_orders") -> DataFrame:
    """Every column of one table: counts, nulls, exact distinct values and its typed block."""
    df = read_table(spark, folder, table)
    return P.profile({table: df}).select(*PROFILE_COLUMNS)


def _columns_of_category(tables: dict[str, DataFrame], wanted: str) -> dict[str, list[str]]:
    return {t: [f.name for f in df.schema.fields if type_category(f.dataType) == wanted] for t, df in tables.items()}


def basic_stats(spark: SparkSession, folder: str, table: str = "order_items") -> DataFrame:
    """Row, null and exact distinct counts with null percentage for every column of a table."""
    df = read_table(spark, folder, table)
    return P.profile({table: df}, blocks=frozenset()).select(
        "column_name", "total_rows", "distinct_count", "null_count", "null_percentage"
    )


def numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max, mean and sample standard deviation (as double) of every numeric shop column."""
    tables = shop(spark, folder)
    cols = _columns_of_category(tables, "numeric")
    return P.profile({t: tables[t] for t in cols if cols[t]}, cols, blocks=frozenset({"numeric"}), distinct=False).select(
        "table_name", "column_name", F.col("non_null_count").alias("non_null_count"), "min_value", "max_value",
        "mean_value", "std_dev",
    )


def datetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest, latest, calendar-day span and time-of-day presence of every date/timestamp column."""
    tables = shop(spark, folder)
    cols = _columns_of_category(tables, "datetime")
    return P.profile({t: tables[t] for t in cols if cols[t]}, cols, blocks=frozenset({"datetime"}), distinct=False).select(
        "table_name", "column_name", "min_date", "max_date", "date_range_days", "has_time_component"
    )


def string_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest, longest and mean length in code points of every text column of the shop."""
    tables = shop(spark, folder)
    cols = _columns_of_category(tables, "string")
    return P.profile({t: tables[t] for t in cols if cols[t]}, cols, blocks=frozenset({"string"}), distinct=False).select(
        "table_name", "column_name", "min_length", "max_length", "avg_length"
    )


def top_values(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent non-null values of each text column of orders and customers."""
    tables = shop(spark, folder, ("shop_orders", "shop_customers"))
    refs = [r for t, df in tables.items() for r in P.column_refs(t, df) if r.category == "string"]
    return P.top_values_long(tables, refs, k).select("table_name", "column_name", "rank", "value", "frequency")


def profile_pattern(
    spark: SparkSession, folder: str, table: str = "shop_customers", pattern: str = "%name", names=None
) -> DataFrame:
    """Counts of the columns whose names match a LIKE pattern (an explicit list wins), in table order."""
    df = read_table(spark, folder, table)
    chosen = P.choose_columns(df, table, names=names, pattern=pattern)
    if not chosen:
        return spark.createDataFrame(
            [],
            "column_name string, ordinal_position int, total_rows bigint, null_count bigint, "
            "distinct_count bigint, null_percentage double",
        )
    return P.profile({table: df}, {table: chosen}, blocks=frozenset()).select(
        "column_name", "ordinal_position", "total_rows", "null_count", "distinct_count", "null_percentage"
    )


def approx_distinct_counts(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Exact rows and nulls with an estimated distinct count of every scalar shop column, one pass."""
    tables = shop(spark, folder)
    return P.approx_profile(tables, lg_k=lg_k)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate rows of the shop tables and the logs, which may be delivered twice."""
    names = SHOP_TABLES + ("query_log", "server_log")
    return P.duplicate_rows(read_tables(spark, folder, names))


def compare_profile_periods(spark: SparkSession, folder: str, since: str = "2026-01-01 00:00:00") -> DataFrame:
    """What each column of customers, products, orders and reviews held before a date and since then."""
    tables = shop(spark, folder, ("shop_customers", "products", "shop_orders", "product_reviews"))
    start = F.lit(since).cast("timestamp_ntz")
    return compare_periods(tables, {t: F.col("order_date" if t == "shop_orders" else "created_at") >= start for t in tables})


def catalog_stats_profile(spark: SparkSession, folder: str, table: str = "order_items") -> DataFrame:
    """Profile a table from stored column statistics, scanning only columns without them."""
    return stats_profile(spark, read_table(spark, folder, table), table)


PROFILE_ALL_COLUMNS = ["table_name", "column_name"] + [
    c for c in PROFILE_COLUMNS if c not in ("column_name", "ordinal_position", "data_type")
]


AT_ONCE = 3  # tables profiled side by side


def profile_all_tables(
    spark: SparkSession, folder: str, names=SHOP_TABLES, output: str | None = None, batch: int = 1
) -> DataFrame:
    """Profile every column of every table into one written profile table, resumable.

    Tables are profiled in batches of up to ``batch``. A batch shares one frequency shuffle
    per value type, but is committed as a whole, so by default each table is its own. The
    result is written, partitioned by table, to a new folder under ``output/profiles``, and
    only after that are its tables marked done (with that folder) in a new record under
    ``output/_progress``. Nothing is ever written over: a rerun skips tables marked done and
    redoes at most the batches in flight. A table that cannot be opened, or whose data prove
    damaged, is marked failed with the reason; the others go on. Returns the profile table: one row per (table_name, column_name).
    """
    out = output or result_dir(spark, "profile_all_tables", folder)
    progress = path_join(out, "_progress")
    progress_schema = "table_name string, status string, detail string, location string"
    try:
        marks = spark.read.schema(progress_schema).parquet(path_join(progress, "*")).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        marks = []  # nothing recorded yet
    done = {r["table_name"]: r["location"] for r in marks if r["status"] == "done"}
    todo = [t for t in names if t not in done]
    tables, failed = try_read_tables(spark, folder, todo)

    def mark(rows) -> None:
        # One record folder per write, never rewritten: progress only grows.
        spark.createDataFrame(rows, progress_schema).coalesce(1).write.parquet(fresh_dir(progress))

    if any(t in failed for t in todo):
        mark([(t, "failed", failed[t], None) for t in todo if t in failed])
    readable = [t for t in todo if t in tables]
    groups = [readable[start : start + max(1, batch)] for start in range(0, len(readable), max(1, batch))]

    def attempt(group: list[str]) -> None:
        location = fresh_dir(path_join(out, "profiles"))
        try:
            found = P.profile({t: tables[t] for t in group}).select(*PROFILE_ALL_COLUMNS)
            found.write.partitionBy("table_name").parquet(location)
        except (PySparkException, Py4JJavaError) as error:
            if len(group) > 1:  # one by one, to find the damaged table
                for t in group:
                    attempt([t])
            else:
                mark([(group[0], "failed", str(error), None)])
            return
        mark([(t, "done", None, location) for t in group])
        done.update({t: location for t in group})

    with ThreadPoolExecutor(max_workers=AT_ONCE) as pool:  # each batch is committed by itself
        list(pool.map(attempt, groups))
    finished = [t for t in names if t in done]
    if not finished:
        return spark.createDataFrame([], _profile_all_schema())
    by_location: dict[str, list[str]] = {}
    for t in finished:
        by_location.setdefault(done[t], []).append(t)
    parts = [
        spark.read.schema(_profile_all_schema()).parquet(loc).where(F.col("table_name").isin(ts)).select(*PROFILE_ALL_COLUMNS)
        for loc, ts in by_location.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def profile_status(spark: SparkSession, output: str) -> DataFrame:
    """Progress of a profile table: one row per attempt (done or failed, with the reason)."""
    return spark.read.parquet(path_join(output, "_progress", "*"))


def _profile_all_schema() -> T.StructType:
    fields = {name: dt for name, dt in P.PROFILE_STRUCT_FIELDS}
    fields["distinct_count"] = T.LongType()
    fields["null_count"] = T.LongType()
    fields["null_percentage"] = T.DoubleType()
    fields["top_values"] = P.TOP_VALUES_TYPE
    return T.StructType([T.StructField(c, fields[c]) for c in PROFILE_ALL_COLUMNS])


# DuckDB SQL stating the same results, for tests.

PROFILE_TABLE_COLUMNS_SQL = (Path(__file__).parent / "profile_table_columns.sql").read_text()
PROFILE_ALL_TABLES_SQL = (Path(__file__).parent / "profile_all_tables.sql").read_text()

BASIC_STATS_SQL = """
WITH t AS (SELECT count(*) AS n FROM order_items),
c AS (
  SELECT 'order_item_id' AS column_name, count(order_item_id) AS nn, count(DISTINCT order_item_id) AS d FROM order_items
  UNION ALL SELECT 'order_id', count(order_id), count(DISTINCT order_id) FROM order_items
  UNION ALL SELECT 'product_id', count(product_id), count(DISTINCT product_id) FROM order_items
  UNION ALL SELECT 'quantity', count(quantity), count(DISTINCT quantity) FROM order_items
  UNION ALL SELECT 'unit_price', count(unit_price), count(DISTINCT unit_price) FROM order_items
  UNION ALL SELECT 'discount', count(discount), count(DISTINCT discount) FROM order_items
)
SELECT column_name, t.n AS total_rows, d AS distinct_count, t.n - nn AS null_count,
       CASE WHEN t.n = 0 THEN 0.0 ELSE 100.0 * (t.n - nn) / t.n END AS null_percentage
FROM c, t
"""

NUMERIC_STATS_SQL = """
WITH v AS (
  UNPIVOT (SELECT customer_id::DOUBLE AS customer_id, credit_limit::DOUBLE AS credit_limit FROM shop_customers)
    ON COLUMNS(*) INTO NAME column_name VALUE x
), v2 AS (
  SELECT 'shop_customers' AS table_name, * FROM v
  UNION ALL SELECT 'products', * FROM (UNPIVOT (SELECT product_id::DOUBLE AS product_id, price::DOUBLE AS price,
      stock_quantity::DOUBLE AS stock_quantity, weight_kg::DOUBLE AS weight_kg FROM products) ON COLUMNS(*) INTO NAME column_name VALUE x)
  UNION ALL SELECT 'shop_orders', * FROM (UNPIVOT (SELECT order_id::DOUBLE AS order_id, customer_id::DOUBLE AS customer_id,
      total_amount::DOUBLE AS total_amount, shipping_address_id::DOUBLE AS shipping_address_id FROM shop_orders)
      ON COLUMNS(*) INTO NAME column_name VALUE x)
  UNION ALL SELECT 'order_items', * FROM (UNPIVOT (SELECT order_item_id::DOUBLE AS order_item_id, order_id::DOUBLE AS order_id,
      product_id::DOUBLE AS product_id, quantity::DOUBLE AS quantity, unit_price::DOUBLE AS unit_price,
      discount::DOUBLE AS discount FROM order_items) ON COLUMNS(*) INTO NAME column_name VALUE x)
  UNION ALL SELECT 'shipping_addresses', * FROM (UNPIVOT (SELECT address_id::DOUBLE AS address_id,
      customer_id::DOUBLE AS customer_id FROM shipping_addresses) ON COLUMNS(*) INTO NAME column_name VALUE x)
  UNION ALL SELECT 'product_reviews', * FROM (UNPIVOT (SELECT review_id::DOUBLE AS review_id, product_id::DOUBLE AS product_id,
      customer_id::DOUBLE AS customer_id, rating::DOUBLE AS rating, helpful_votes::DOUBLE AS helpful_votes
      FROM product_reviews) ON COLUMNS(*) INTO NAME column_name VALUE x)
)
SELECT table_name, column_name, count(x) AS non_null_count, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, stddev_samp(x) AS std_dev
FROM v2 GROUP BY table_name, column_name
"""

STRING_LENGTHS_SQL = """
WITH v AS (
  SELECT 'shop_customers' AS table_name, column_name, x FROM (UNPIVOT (SELECT email, first_name, last_name, phone,
      loyalty_tier, country FROM shop_customers) ON COLUMNS(*) INTO NAME column_name VALUE x)
  UNION ALL SELECT 'products', column_name, x FROM (UNPIVOT (SELECT sku, name, category, category_code FROM products)
      ON COLUMNS(*) INTO NAME column_name VALUE x)
  UNION ALL SELECT 'shop_orders', column_name, x FROM (UNPIVOT (SELECT status, currency, coupon_code, notes FROM shop_orders)
      ON COLUMNS(*) INTO NAME column_name VALUE x)
  UNION ALL SELECT 'shipping_addresses', column_name, x FROM (UNPIVOT (SELECT street, city, postal_code, country
      FROM shipping_addresses) ON COLUMNS(*) INTO NAME column_name VALUE x)
  UNION ALL SELECT 'product_reviews', column_name, x FROM (UNPIVOT (SELECT title, review_text FROM product_reviews)
      ON COLUMNS(*) INTO NAME column_name VALUE x)
), names AS (
  SELECT * FROM (VALUES ('shop_customers','email'),('shop_customers','first_name'),('shop_customers','last_name'),
    ('shop_customers','phone'),('shop_customers','loyalty_tier'),('shop_customers','country'),('products','sku'),
    ('products','name'),('products','category'),('products','category_code'),('shop_orders','status'),
    ('shop_orders','currency'),('shop_orders','coupon_code'),('shop_orders','notes'),('shipping_addresses','street'),
    ('shipping_addresses','city'),('shipping_addresses','postal_code'),('shipping_addresses','country'),
    ('product_reviews','title'),('product_reviews','review_text')) AS n(table_name, column_name)
)
SELECT n.table_name, n.column_name, min(length(x)) AS min_length, max(length(x)) AS max_length,
       avg(length(x)) AS avg_length
FROM names n LEFT JOIN v ON v.table_name = n.table_name AND v.column_name = n.column_name
GROUP BY n.table_name, n.column_name
"""

DATETIME_STATS_SQL = """
WITH v AS (
  SELECT 'shop_customers' AS table_name, 'created_at' AS column_name, created_at::TIMESTAMP AS x, false AS is_date FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'birth_date', birth_date::TIMESTAMP, true FROM shop_customers
  UNION ALL SELECT 'products', 'created_at', created_at::TIMESTAMP, false FROM products
  UNION ALL SELECT 'products', 'discontinued_on', discontinued_on::TIMESTAMP, true FROM products
  UNION ALL SELECT 'shop_orders', 'order_date', order_date::TIMESTAMP, false FROM shop_orders
  UNION ALL SELECT 'product_reviews', 'created_at', created_at::TIMESTAMP, false FROM product_reviews
)
SELECT table_name, column_name, min(x) AS min_date, max(x) AS max_date,
       date_diff('day', min(x)::DATE, max(x)::DATE)::INTEGER AS date_range_days,
       coalesce(bool_or(x <> date_trunc('day', x)) AND NOT any_value(is_date), false) AS has_time_component
FROM v GROUP BY table_name, column_name
"""

TOP_VALUES_SQL = """
WITH v AS (
  SELECT 'shop_orders' AS table_name, column_name, x FROM (UNPIVOT (SELECT status, currency, coupon_code, notes
      FROM shop_orders) ON COLUMNS(*) INTO NAME column_name VALUE x)
  UNION ALL SELECT 'shop_customers', column_name, x FROM (UNPIVOT (SELECT email, first_name, last_name, phone,
      loyalty_tier, country FROM shop_customers) ON COLUMNS(*) INTO NAME column_name VALUE x)
), f AS (
  SELECT table_name, column_name, x AS value, count(*) AS frequency FROM v GROUP BY ALL
)
SELECT table_name, column_name, rank, value, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY frequency DESC, value ASC)::INTEGER AS rank FROM f)
WHERE rank <= 10
"""

PROFILE_PATTERN_SQL = """
WITH t AS (SELECT count(*) AS n FROM shop_customers),
c AS (
  SELECT 'first_name' AS column_name, 3 AS ordinal_position, count(first_name) AS nn,
         count(DISTINCT first_name) AS d FROM shop_customers
  UNION ALL SELECT 'last_name', 4, count(last_name), count(DISTINCT last_name) FROM shop_customers
)
SELECT column_name, ordinal_position, t.n AS total_rows, t.n - nn AS null_count, d AS distinct_count,
       CASE WHEN t.n = 0 THEN 0.0 ELSE 100.0 * (t.n - nn) / t.n END AS null_percentage
FROM c, t
"""

DUPLICATE_ROWS_SQL = """
WITH t AS (
  SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS total_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows,
         (SELECT count(*) FROM (SELECT * FROM shop_customers GROUP BY ALL HAVING count(*) > 1)) AS duplicated_groups
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
         (SELECT count(*) FROM (SELECT product_id, sku, name, category, category_code, price, stock_quantity, weight_kg,
                                       tags, dimensions, thumbnail, created_at, discontinued_on
                                FROM products GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
         (SELECT count(*) FROM (SELECT * FROM shop_orders GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
         (SELECT count(*) FROM (SELECT * FROM order_items GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'shipping_addresses', (SELECT count(*) FROM shipping_addresses),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shipping_addresses)),
         (SELECT count(*) FROM (SELECT * FROM shipping_addresses GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'product_reviews', (SELECT count(*) FROM product_reviews),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM product_reviews)),
         (SELECT count(*) FROM (SELECT * FROM product_reviews GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'query_log', (SELECT count(*) FROM query_log), (SELECT count(*) FROM (SELECT DISTINCT * FROM query_log)),
         (SELECT count(*) FROM (SELECT * FROM query_log GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'server_log', (SELECT count(*) FROM server_log), (SELECT count(*) FROM (SELECT DISTINCT * FROM server_log)),
         (SELECT count(*) FROM (SELECT * FROM server_log GROUP BY ALL HAVING count(*) > 1))
)
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS duplicate_rows, duplicated_groups FROM t
"""
