"""Profiles from stored column statistics instead of a scan of the values.

The table is registered in the session catalog over its files and
``ANALYZE TABLE … COMPUTE STATISTICS FOR COLUMNS`` collects, in distributed scans of a
chunk of columns each, the row count and per column the null count, min, max and an
estimated distinct count (HyperLogLog++, relative standard error 2 %). The statistics are then read back per column with
``DESCRIBE EXTENDED``. Columns Spark keeps no statistics for (lists, structs, maps)
are profiled by a scan instead and report the exact distinct count.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.types import category
from tablescope.operators.profile import profile

_ROWS = re.compile(r"(\d+)\s+rows")


def _table_for(spark: SparkSession, df: DataFrame, name: str) -> str:
    files = sorted(df.inputFiles())
    digest = hashlib.sha1(("|".join(files)).encode("utf-8")).hexdigest()[:12]
    catalog_name = f"tablescope_stats_{re.sub(r'[^A-Za-z0-9_]', '_', name)}_{digest}"
    if not spark.catalog.tableExists(catalog_name):
        if not files:
            raise ValueError(f"table '{name}' has no files to collect statistics for")
        # One file is registered as it is; a folder of files by the folder that holds them all.
        location = files[0] if len(files) == 1 else _common_folder(files)
        path = location.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{catalog_name}` USING parquet OPTIONS (path '{path}')")
    return catalog_name


def _common_folder(files: list[str]) -> str:
    """The deepest folder containing every file (URIs keep their scheme)."""
    parts = [f.rstrip("/").split("/")[:-1] for f in files]
    common = []
    for level in zip(*parts):
        if len(set(level)) != 1:
            break
        common.append(level[0])
    return "/".join(common)


def _describe(spark: SparkSession, table: str, column: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE EXTENDED `{table}` `{column}`").collect()
    return {r["info_name"]: r["info_value"] for r in rows}


def _number(text: str | None) -> float | None:
    if text is None or text == "NULL":
        return None
    try:
        return float(text)
    except ValueError:
        return None


# Relative standard error of the distinct-count sketches ANALYZE keeps (Spark's default is
# 0.05); 0.02 keeps estimates within 10 % by five standard errors.
NDV_MAX_ERROR = 0.02
# Columns per ANALYZE: each column's sketch is a few hundred longs in the aggregation buffer.
ANALYZE_CHUNK_COLUMNS = 20


def _has_column_stats(dt: T.DataType) -> bool:
    return isinstance(
        dt, (T.NumericType, T.StringType, T.BinaryType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    )


def analyze_columns(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Collect row count and column statistics, a chunk of columns per (narrow) scan."""
    names = [f.name for f in df.schema.fields if _has_column_stats(f.dataType)]
    previous = spark.conf.get("spark.sql.statistics.ndv.maxError", None)
    spark.conf.set("spark.sql.statistics.ndv.maxError", str(NDV_MAX_ERROR))
    try:
        if not names:
            spark.sql(f"ANALYZE TABLE `{table}` COMPUTE STATISTICS")
        for i in range(0, len(names), ANALYZE_CHUNK_COLUMNS):
            cols = ", ".join(f"`{n}`" for n in names[i : i + ANALYZE_CHUNK_COLUMNS])
            spark.sql(f"ANALYZE TABLE `{table}` COMPUTE STATISTICS FOR COLUMNS {cols}")
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.statistics.ndv.maxError")
        else:
            spark.conf.set("spark.sql.statistics.ndv.maxError", previous)


def stats_profile(spark: SparkSession, df: DataFrame, name: str, catalog_table: str | None = None) -> DataFrame:
    """column_name, total_rows, null_count, distinct_count, min_value, max_value, stats_source."""
    table = catalog_table or _table_for(spark, df, name)
    analyze_columns(spark, table, df)
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED `{table}`").where(F.col("col_name") == "Statistics").collect()
    m = _ROWS.search(detail[0]["data_type"]) if detail else None
    total = int(m.group(1)) if m else None
    rows, scanned = [], []
    for f in df.schema.fields:
        info = _describe(spark, table, f.name)
        nulls, distinct = info.get("num_nulls"), info.get("distinct_count")
        if total is None or nulls in (None, "NULL") or distinct in (None, "NULL"):
            scanned.append(f.name)
            continue
        numeric = category(f.dataType) == "numeric"
        rows.append(
            (
                f.name,
                total,
                int(nulls),
                int(distinct),
                _number(info.get("min")) if numeric else None,
                _number(info.get("max")) if numeric else None,
                "catalog",
            )
        )
    schema = (
        "column_name string, total_rows bigint, null_count bigint, distinct_count bigint, "
        "min_value double, max_value double, stats_source string"
    )
    out = spark.createDataFrame(rows, schema)
    if scanned:
        scan = profile({name: df}, {name: scanned}, blocks=frozenset({"numeric"})).select(
            "column_name",
            "total_rows",
            "null_count",
            "distinct_count",
            "min_value",
            "max_value",
            F.lit("scan").alias("stats_source"),
        )
        out = out.unionByName(scan)
    return out
