"""Streams that redact logs, audit logged SQL and shape review texts into sink tables.

Each job reads Parquet files of a folder as a stream (file order, in
micro-batches of at most ``max_files`` files), applies the same column expressions as the
batch jobs, and appends to a Parquet sink. The sink's commit log and the query's
checkpoint live in one folder per job; a restart resumes from the last committed
batch, so rows are neither lost nor written twice, and rows that arrive late are
processed like any other (the rules are per row, no state or watermark is needed).

The daily figures of tools also count repeated deliveries once, however far apart they
arrive, so the ids of all calls are kept as state, on the executors' disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.redaction import redact
from tablescope.functions.shaping import TEXT_LIMIT_DEFAULT, check_text_limit, shape_text
from tablescope.functions.sqltext import classify_statement
from tablescope.session import path_join
from tablescope.sources.written import write_one_file


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int = 1000) -> DataFrame:
    """Stream ``<folder>/<table>.parquet``: one Parquet file, or a folder that files arrive in."""
    name = f"{table}.parquet"
    path = path_join(folder, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", max_files)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        # A single file: stream its folder, restricted to that file name.
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_sink(rows: DataFrame, job_dir: str) -> DataFrame:
    """Append a stream to ``<job_dir>/sink`` until no input is left; return the sink table.

    Progress is kept in ``<job_dir>/checkpoint``; running again after a stop picks up
    where the committed batches end.
    """
    sink = path_join(job_dir, "sink")
    query = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", path_join(job_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream into {sink} failed: {query.exception()}")
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(sink)


def redact_stream(rows: DataFrame) -> DataFrame:
    text, word = redact(F.col("message"))
    return rows.select("log_id", "logged_at", "ingested_at", text.alias("message"), word.alias("redacted_word"))


def classify_stream(rows: DataFrame) -> DataFrame:
    classes = classify_statement(F.col("statement"))
    return (
        rows.where(F.col("statement").isNotNull())
        .select("query_id", "submitted_at", F.posexplode(classes).alias("statement_index", "_c"))
        .select(
            "query_id",
            "submitted_at",
            F.col("statement_index").cast("int").alias("statement_index"),
            F.col("_c.query_type").alias("query_type"),
            F.col("_c.category").alias("category"),
        )
    )


def shape_review_stream(rows: DataFrame, limit: int = TEXT_LIMIT_DEFAULT) -> DataFrame:
    check_text_limit(limit)
    text, flag = shape_text(F.col("review_text"), limit)
    return rows.select("review_id", text.alias("review_text"), flag.alias("was_truncated"))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_tool_health(rows: DataFrame, job_dir: str) -> DataFrame:
    """Daily figures of calls per tool from a stream of logged calls, until no input is left.

    Each batch adds its own sums to ``<job_dir>/figures`` as one small file, which appears whole
    or not at all. A batch that runs again after a stop repeats the same sums under another
    attempt, and only one attempt of a batch counts.
    """
    figures = path_join(job_dir, "figures")
    status = lambda name: F.count_if(F.col("status") == name)
    sums = [
        F.count(F.lit(1)).alias("calls"),
        status("error").alias("errors"),
        status("timeout").alias("timeouts"),
        F.count("duration_ms").alias("timed_calls"),
        F.sum(F.col("duration_ms").cast("double")).alias("total_ms"),
        F.max(F.col("duration_ms").cast("double")).alias("max_ms"),
    ]

    def add(calls: DataFrame, batch: int) -> None:
        daily = calls.groupBy(F.to_date("submitted_at").alias("day"), "tool_name").agg(*sums)
        daily = daily.withColumns({"batch": F.lit(batch).cast("long"), "attempt": F.lit(uuid.uuid4().hex)})
        write_one_file(daily, figures)  # at most one row for each day and tool

    spark = rows.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        calls = rows.select("query_id", "submitted_at", "tool_name", "status", "duration_ms").dropDuplicates(["query_id"])
        writer = calls.writeStream.foreachBatch(add).option("checkpointLocation", path_join(job_dir, "checkpoint"))
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return tool_health(spark, figures)


def tool_health(spark: SparkSession, figures: str) -> DataFrame:
    """The figures as they stand, also while the stream runs: one row for each day and tool."""
    parts = spark.read.parquet(figures)
    counted = parts.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    whole = [F.sum(c).alias(c) for c in ("calls", "errors", "timeouts", "timed_calls", "total_ms")]
    daily = parts.join(counted, ["batch", "attempt"]).groupBy("day", "tool_name").agg(*whole, F.max("max_ms").alias("max_ms"))
    mean = F.try_divide("total_ms", "timed_calls").alias("mean_ms")
    return daily.select("day", "tool_name", "calls", "errors", "timeouts", "timed_calls", mean, "max_ms")
