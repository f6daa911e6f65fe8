"""Row-capped read-only queries over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import bounded as B
from tablescope.plans.common import shop
from tablescope.sources.tables import register_views

EXECUTE_BOUNDED_QUERY = "SELECT status, COUNT(*) AS n FROM shop_orders GROUP BY status ORDER BY n DESC, status"
BOUNDED_QUERY_TOTAL = "SELECT * FROM order_items WHERE product_id = 1"
Q_FILTER = (
    "SELECT order_id, customer_id, total_amount FROM shop_orders "
    "WHERE status = 'delivered' AND total_amount > 1000 ORDER BY order_id"
)
Q_COUNT = "SELECT COUNT(*) AS n FROM order_items"
Q_GROUP_ORDER = (
    "SELECT currency, COUNT(*) AS orders, SUM(total_amount) AS revenue FROM shop_orders "
    "GROUP BY currency ORDER BY revenue DESC, currency"
)
Q_CTE = (
    "WITH recent AS (SELECT * FROM shop_orders WHERE order_date >= TIMESTAMP '2026-01-01 00:00:00') "
    "SELECT customer_id, COUNT(*) AS n, SUM(total_amount) AS spend FROM recent GROUP BY customer_id "
    "ORDER BY n DESC, customer_id NULLS FIRST"
)
Q_SUBQUERY = "SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id FROM shop_orders) AS d"
Q_JOIN_ORDERS = (
    "SELECT c.customer_id, c.email, o.order_id, o.order_date, o.total_amount FROM shop_customers c "
    "JOIN shop_orders o ON o.customer_id = c.customer_id ORDER BY o.order_date DESC, o.order_id DESC"
)
Q_SET_OPS = """
WITH a AS (SELECT customer_id FROM shop_orders), b AS (SELECT customer_id FROM product_reviews)
SELECT (SELECT COUNT(*) FROM (SELECT customer_id FROM a UNION ALL SELECT customer_id FROM b) u) AS union_all_rows,
       (SELECT COUNT(*) FROM (SELECT customer_id FROM a UNION SELECT customer_id FROM b) u) AS union_distinct,
       (SELECT COUNT(*) FROM (SELECT customer_id FROM a INTERSECT SELECT customer_id FROM b) i) AS intersect_distinct,
       (SELECT COUNT(*) FROM (SELECT customer_id FROM b EXCEPT SELECT customer_id FROM a) e) AS except_distinct
"""


def run(spark: SparkSession, folder: str, statement: str, cap: int) -> DataFrame:
    """Register the shop tables as views and run one statement through the bounded path."""
    register_views(spark, shop(spark, folder))
    return B.execute_bounded(spark, statement, cap).rows





def execute_bounded_query(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per status, first 3 rows, through the read-only capped path."""
    return run(spark, folder, EXECUTE_BOUNDED_QUERY, 3)


def bounded_query_total(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of a capped query: rows returned, cap hit, full row count at the cap."""
    register_views(spark, shop(spark, folder))
    return B.summary(spark, BOUNDED_QUERY_TOTAL, 1000)


def q_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Large delivered orders (exact status text), first 1000 by order_id, through the capped path."""
    return run(spark, folder, Q_FILTER, 1000)


def q_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the order items, exact copies included, through the capped path."""
    return run(spark, folder, Q_COUNT, 1000)


def q_group_order(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and exact revenue per stored currency text, largest revenue first."""
    return run(spark, folder, Q_GROUP_ORDER, 1000)


def q_cte(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and spend per customer over recent orders, written with a common table expression."""
    return run(spark, folder, Q_CTE, 1000)


def q_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ordering customers (null counted as one) through a derived table."""
    return run(spark, folder, Q_SUBQUERY, 1000)


def q_join_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 newest orders with their customer's email (inner join)."""
    return run(spark, folder, Q_JOIN_ORDERS, 10)


def q_set_ops(spark: SparkSession, folder: str) -> DataFrame:
    """Ordering versus reviewing customers by union, intersect and except (null is one value)."""
    return run(spark, folder, Q_SET_OPS, 1000)


# The same statements with the cap written as LIMIT, for DuckDB.
EXECUTE_BOUNDED_QUERY_SQL = EXECUTE_BOUNDED_QUERY + " LIMIT 3"
Q_FILTER_SQL = Q_FILTER + " LIMIT 1000"
Q_COUNT_SQL = Q_COUNT + " LIMIT 1000"
Q_GROUP_ORDER_SQL = Q_GROUP_ORDER + " LIMIT 1000"
Q_CTE_SQL = Q_CTE + " LIMIT 1000"
Q_SUBQUERY_SQL = Q_SUBQUERY + " LIMIT 1000"
Q_JOIN_ORDERS_SQL = Q_JOIN_ORDERS + " LIMIT 10"
Q_SET_OPS_SQL = Q_SET_OPS

BOUNDED_QUERY_TOTAL_SQL = """
WITH r AS (SELECT count(*) AS n FROM order_items WHERE product_id = 1)
SELECT 1000 AS row_limit, least(n, 1000) AS rows_returned, least(n, 1000) = 1000 AS at_cap,
       CASE WHEN least(n, 1000) = 1000 THEN n END AS rows_available,
       coalesce(CASE WHEN least(n, 1000) = 1000 THEN n END > least(n, 1000), false) AS limited
FROM r
"""
