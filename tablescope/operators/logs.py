"""Jobs over logs: credential redaction, SQL statement audit, latency summaries.

All text rules are built-in column expressions (``functions.redaction``,
``functions.sqltext``), so the same code runs on a batch frame and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.redaction import redact
from tablescope.functions.sqltext import classify_statement, strip_comments
from tablescope.operators.ranks import values_at_ranks


def redact_messages(df: DataFrame, message: str = "message", keep=None) -> DataFrame:
    """Replace credential-bearing messages; adds ``redacted_word``. Row count unchanged."""
    text, word = redact(F.col(message))
    cols = [c for c in (keep or df.columns) if c != message]
    return df.select(*cols, text.alias(message), word.alias("redacted_word"))


def strip_statement_comments(df: DataFrame, statement: str = "statement", keep=("query_id",)) -> DataFrame:
    """Rows with a statement, plus ``stripped``: comments removed and the text trimmed."""
    return df.where(F.col(statement).isNotNull()).select(
        *keep, statement, strip_comments(F.col(statement)).alias("stripped")
    )


def classify_statements(df: DataFrame, statement: str = "statement", keep=("query_id",)) -> DataFrame:
    """One row per piece of every logged batch: statement_index, query_type, category, batch_allowed.

    The pieces of a row are classed in one array expression, so ``batch_allowed``
    (every piece allowed) needs no shuffle; the array is then exploded.
    """
    classes = classify_statement(F.col(statement))
    staged = df.where(F.col(statement).isNotNull()).select(
        *keep,
        classes.alias("_classes"),
        F.forall(classes, lambda x: x["category"].isNull()).alias("batch_allowed"),
    )
    return staged.select(
        *keep, F.posexplode("_classes").alias("statement_index", "_c"), "batch_allowed"
    ).select(
        *keep,
        F.col("statement_index").cast("int").alias("statement_index"),
        F.col("_c.query_type").alias("query_type"),
        F.col("_c.category").alias("category"),
        "batch_allowed",
    )


def statement_audit_summary(df: DataFrame) -> DataFrame:
    """Pieces and distinct calls per (day of submitted_at, client_name, category or 'allowed')."""
    pieces = classify_statements(df, keep=("query_id", "submitted_at", "client_name"))
    return (
        pieces.select(
            F.to_date("submitted_at").alias("day"),
            "client_name",
            F.coalesce(F.col("category"), F.lit("allowed")).alias("category"),
            "query_id",
        )
        .groupBy("day", "client_name", "category")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("pieces"),
            F.count_distinct("query_id").cast("bigint").alias("calls"),
        )
    )


def latency_summary(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact count, range, mean, sample spread, median and p95/p99 of ``value`` per group.

    p_q is the value at 0-based index min(floor(n * q), n - 1) of the sorted values;
    the median is the middle value or the mean of the two middle ones. The order statistics
    are selected without sorting (``ranks``), so a group with a third of all rows is spread
    over many tasks. Rows without a group form one.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.struct(F.col(group).alias("k")).alias("_g"), F.col(value).cast("double").alias("_v"))
    stats = vals.groupBy("_g").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("_v").alias("min_ms"),
        F.max("_v").alias("max_ms"),
        F.avg("_v").alias("mean_ms"),
        F.stddev_samp("_v").alias("_sd"),
    )
    n = F.col("n")
    idx = {
        0: F.floor((n - 1) / 2),
        1: F.floor(n / 2),
        2: F.least(F.floor(n * 0.95), n - 1),
        3: F.least(F.floor(n * 0.99), n - 1),
    }
    targets = stats.select(
        F.col("_g").alias("g"),
        F.explode(F.array(*[F.struct(F.lit(t).alias("t"), e.cast("bigint").alias("r")) for t, e in idx.items()])).alias("x"),
    ).select("g", "x.t", "x.r")
    found = values_at_ranks(vals.toDF("g", "v"), targets.select("g", "r"))
    picked = found.join(targets, ["g", "r"]).toDF("_g", "_r", "_v", "_t")
    at = picked.groupBy("_g").agg(
        *[F.max(F.when(F.col("_t") == t, F.col("_v"))).alias(name) for t, name in ((0, "_vlo"), (1, "_vhi"), (2, "p95_ms"), (3, "p99_ms"))]
    )
    out = stats.join(at, "_g")
    return out.select(
        F.col("_g.k").alias(group),
        "n",
        "min_ms",
        "max_ms",
        "mean_ms",
        F.when(n < 2, F.lit(0.0)).otherwise(F.col("_sd")).alias("stdev_ms"),
        ((F.col("_vlo") + F.col("_vhi")) / 2.0).alias("median_ms"),
        "p95_ms",
        "p99_ms",
    )


def approx_percentiles(df: DataFrame, groups, value: str, accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate p50, p95, p99 per group in one aggregation pass.

    ``percentile_approx`` keeps a mergeable quantile summary per group and task, so
    the pass is partial-aggregated; rank error is at most n / accuracy.
    """
    pct = F.percentile_approx(F.col(value).cast("double"), [0.5, 0.95, 0.99], accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), pct.alias("_p"))
        .select(*groups, "n", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"), F.col("_p")[2].alias("p99_ms"))
    )


def top_messages(df: DataFrame, group: str, message: Column, k: int = 10) -> DataFrame:
    """The k most frequent messages per group (frequency desc, message asc), with rank."""
    counts = df.select(F.col(group).alias(group), message.alias("message")).groupBy(group, "message").agg(
        F.count(F.lit(1)).cast("bigint").alias("frequency")
    )
    w = Window.partitionBy(group).orderBy(F.desc("frequency"), F.asc("message"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group, "rank", "message", "frequency")
    )


def redacted_profile_samples(df: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent messages per logger, redacted before they are counted and shown."""
    text, _ = redact(F.col("message"))
    return top_messages(df, "logger", text, k)
