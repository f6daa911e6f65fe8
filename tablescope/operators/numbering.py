"""Global row numbering in a sort order, without a single-partition window.

``row_number() over (order by k)`` with no partition clause moves every row into one
task. Here the rows are sorted with a range-partitioned ``orderBy`` instead, the
sorted result is checkpointed to the shared checkpoint folder (so partition contents
and order are fixed even if executors are lost and work is redone), and each row
gets ``offset of its partition + position inside it``. The offsets come from one
count per partition: a frame with one row per partition, whose size is bounded by
the partition count, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based bigint ``name``: each row's place in ``order`` over the whole frame.

    The order should be total (break ties with more columns) for repeatable numbers.
    """
    shared_dir(df.sparkSession)  # checkpoints need the shared folder
    ordered = df.orderBy(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_mid", mid)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    tagged = tagged.withColumn("_part", part).withColumn("_local", local)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_part", "_offset")
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_mid", "_part", "_local", "_offset"
    )


def with_group_positions(
    df: DataFrame, group: list[str], order: list[Column], name: str = "rank_in_group"
) -> DataFrame:
    """Add a 0-based bigint ``name``: each row's place in ``order`` within its group.

    Rows are numbered globally in (group, order), then each group's first global
    position is subtracted. A group holding a third of all rows is spread over many
    range partitions, so no task holds a whole group.
    """
    numbered = with_positions(df, [F.col(g) for g in group] + order, "_gpos")
    starts = numbered.groupBy(*group).agg(F.min("_gpos").alias("_start"))
    return numbered.join(starts, group).withColumn(name, (F.col("_gpos") - F.col("_start")).cast("bigint")).drop(
        "_gpos", "_start"
    )
