"""Values at given ranks of a sorted column, found without sorting it.

The range between a group's smallest and largest value is cut into equal buckets, which one
aggregate counts. Only buckets that hold a wanted rank are looked at again: while they hold many
rows they are cut further, and the last few rows are counted by value. Finding a row's bucket is
plain arithmetic, however many ranks are wanted, and no task orders more than a few thousand
rows, whatever the size of a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.sources.written import written

BUCKETS = 4096
FEW_ROWS = 10_000  # of a bucket whose values are counted one by one
MOST_CUTS = 5  # bucket numbers of so many cuts fit one bigint


def values_at_ranks(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """(g, r, v): the value at each 0-based rank ``r`` of group ``g``, from ``values`` (g, v) and ``ranks`` (g, r).

    Values are numbers without nulls, NaN being the largest; ranks beyond a group are absent.
    Groups hold no null (wrap a column that may in a struct).
    """
    bounds = (F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    rows = values.select("g", "v", F.lit(0).cast("long").alias("bucket"))
    wanted = ranks.distinct().join(rows.groupBy("g", "bucket").agg(*bounds), "g").where("r < n")
    wanted = written(wanted.withColumn("first", F.lit(0).cast("long")), "ranks")
    found = []
    for cut in range(MOST_CUTS + 1):
        found.append(wanted.where("lo = hi").select("g", "r", F.col("lo").alias("v")))
        large = F.lit(cut < MOST_CUTS) & (F.col("n") > FEW_ROWS)
        found.append(_among_few(rows, wanted.where(F.col("lo") != F.col("hi")).where(~large)))
        wanted = wanted.where(F.col("lo") != F.col("hi")).where(large)
        if wanted.isEmpty():
            break
        share = (F.col("v").cast("double") - F.col("lo").cast("double")) / (F.col("hi").cast("double") - F.col("lo").cast("double"))
        place = F.greatest(F.least(F.floor(share * BUCKETS), F.lit(BUCKETS - 1)), F.lit(0))
        rows = rows.join(wanted.select("g", "bucket", "lo", "hi").distinct(), ["g", "bucket"])
        rows = rows.select("g", "v", F.col("bucket").alias("parent"), (F.col("bucket") * BUCKETS + place).alias("bucket"))
        earlier = Window.partitionBy("g", "parent").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        parts = rows.groupBy("g", "parent", "bucket").agg(*bounds).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        wanted = wanted.select("g", "r", "first", F.col("bucket").alias("parent")).join(parts, ["g", "parent"])
        wanted = wanted.withColumn("first", F.col("first") + F.col("before")).where("r >= first AND r < first + n")
        wanted = written(wanted.select("g", "r", "bucket", "lo", "hi", "n", "first"), "ranks")
    return reduce(DataFrame.unionByName, found)


def _among_few(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The values at ranks whose buckets hold few rows, by counting each value."""
    inside = rows.join(wanted.select("g", "bucket").distinct(), ["g", "bucket"]).groupBy("g", "bucket", "v").agg(F.count(F.lit(1)).alias("k"))
    upto = F.sum("k").over(Window.partitionBy("g", "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = wanted.select("g", "bucket", "r", "first").join(inside.withColumn("upto", upto), ["g", "bucket"])
    return placed.where("r >= first + upto - k AND r < first + upto").select("g", "r", "v")
