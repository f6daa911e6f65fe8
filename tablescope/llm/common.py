"""Helpers shared by the corpus operators: words, samples, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.session import path_join
from tablescope.sources.written import written

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(path_join(folder, f"{table}.parquet"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def with_keys(docs: DataFrame) -> DataFrame:
    """(key, row) for each row of ``docs``: a 128-bit hash of all its columns, and the row as a struct.

    Keys serve joins where ids are missing or given twice. Only equal rows share one. Hashes
    pass over nulls, so the places of nulls count as well.
    """
    values = [*[F.col(f"`{c}`") for c in docs.columns], *[F.col(f"`{c}`").isNull() for c in docs.columns]]
    key = F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
    return docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


MOST_LISTED = 2_000_000  # rows of a few numbers each, some 100 MB in an executor's memory


def short_list(rows: DataFrame) -> DataFrame:
    """A written table of keys, marked for a broadcast if it is short enough.

    Joined with whole texts, a short list then leaves the texts where they are. A longer one
    gives the same result through a shuffle.
    """
    return F.broadcast(rows) if rows.count() <= MOST_LISTED else rows


def is_drawn(key: str, share: float | Column) -> Column:
    """Whether a row belongs to a repeatable sample of the given share, by a hash of ``key``.

    The hash is fine enough for a few thousand rows out of many billions.
    """
    return F.pmod(F.xxhash64(key), F.lit(1 << 48)) < share * float(1 << 48)


def running_start(df: DataFrame, keys: list[str], size: Column, order: list[str], name: str, buckets: int = 256) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows that come earlier within the same keys.

    The rows of a key are dealt over ``buckets`` hash buckets and laid end to end, bucket
    after bucket, so one key that holds a third of all rows is summed by many tasks. The
    order is repeatable; rows that are equal in ``order`` follow each other in any order.
    Keys may be null. ``df`` is read twice: pass a written table.
    """
    rows = df.withColumns({"_size": size.cast("long"), "_bucket": F.pmod(F.xxhash64(*order), F.lit(buckets))})
    before = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "_bucket").agg(F.sum("_size").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_first"),
    )
    starts = written(starts, "starts")
    match = F.col("_bucket") == F.col("_b")
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return (
        rows.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .join(starts, match)
        .withColumn(name, F.col("_first") + F.col("_before"))
        .drop("_size", "_bucket", "_before", "_b", "_first", *[f"_key_{k}" for k in keys])
    )
