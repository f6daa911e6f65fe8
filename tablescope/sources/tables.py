"""Open named tables from a folder of Parquet files or from the session catalog.

Tables are addressed by name; a folder holds one ``<name>.parquet`` per table.
Reading is lazy: only the schema (Parquet footer) is touched until a job runs,
so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablescope.session import path_join

# The shop database: six tables of schema ``shop`` in catalog ``shopdb``.
SHOP_CATALOG = "shopdb"
SHOP_SCHEMA = "shop"
SHOP_TABLES = ("shop_customers", "products", "shop_orders", "order_items", "shipping_addresses", "product_reviews")

# Warehouse catalog export and logs.
CATALOG_TABLES = ("catalog_tables", "catalog_columns", "key_constraints")
LOG_TABLES = ("query_log", "server_log")


class TableNotFoundError(LookupError):
    """Raised when a named table cannot be opened."""

    def __init__(self, name: str, detail: str = ""):
        super().__init__(f"table '{name}' does not exist or cannot be read" + (f": {detail}" if detail else ""))
        self.name = name


def table_path(folder: str, name: str) -> str:
    return path_join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str | None, name: str) -> DataFrame:
    """Open ``<folder>/<name>.parquet``, or without a folder the session catalog's table of that name.

    Raises TableNotFoundError naming the table if it is absent.
    """
    try:
        return spark.read.parquet(table_path(folder, name)) if folder else spark.table(name)
    except AnalysisException as exc:
        raise TableNotFoundError(name, str(exc).splitlines()[0]) from exc


def read_tables(spark: SparkSession, folder: str | None, names) -> dict[str, DataFrame]:
    """Open several tables; every name must exist."""
    return {name: read_table(spark, folder, name) for name in names}


def try_read_tables(spark: SparkSession, folder: str, names) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Open what can be opened; return (tables, {name: error text}) for the rest."""
    ok: dict[str, DataFrame] = {}
    failed: dict[str, str] = {}
    for name in names:
        try:
            ok[name] = read_table(spark, folder, name)
        except TableNotFoundError as exc:
            failed[name] = str(exc)
    return ok, failed


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose tables to ``spark.sql`` under their names (session-scoped temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
