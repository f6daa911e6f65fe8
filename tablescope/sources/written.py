"""Intermediate tables in the shared folder, small results in one file, and a text file for each key."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablescope.session import path_join, shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read instead of a recomputation,
    later steps read only the columns they need, and Spark knows the table's true size
    when it chooses between a broadcast and a shuffle.
    """
    path = path_join(shared_dir(df.sparkSession), "written", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path, compression="zstd")  # read once or twice, so size counts most
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_one_file(df: DataFrame, path: str) -> None:
    """Add a few rows to ``path`` as one file, which appears whole or not at all.

    The finished rows are shuffled to the task that writes them. With ``coalesce(1)`` that task
    would also run every partition of the steps before, each with memory of its own.
    """
    df.repartition(1).write.mode("append").parquet(path)


def write_text_files(df: DataFrame, key: str, text: str, folder: str) -> None:
    """Write the texts as files in ``folder``, with a subfolder ``<key>=<value>`` for each value of an integer key.

    On a mounted file system the tasks put each file in its place. Spark's own writer would start
    processes there to set every file's permissions, some milliseconds for each, and move the
    files one by one on the driver. It writes to all other file systems.
    """
    spark = df.sparkSession
    # A set number of partitions: the work depends on how many files there are, not on their bytes.
    parts = df.select(key, text).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getUri().getScheme() != "file":
        parts.write.partitionBy(key).option("lineSep", "\n").text(folder)
        return
    top = files.makeQualified(path(folder)).toUri().getPath()

    def write(rows: Iterator[Row]) -> None:
        for value, group in groupby(rows, lambda row: row[0]):
            place = os.path.join(top, f"{key}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}")
            os.makedirs(place, exist_ok=True)
            unfinished = os.path.join(place, f".{uuid.uuid4().hex}")
            with open(unfinished, "wb") as file:
                file.writelines(bytes(row[1] or b"") + b"\n" for row in group)
            os.replace(unfinished, os.path.join(place, "part-00000.txt"))  # a task that runs again puts the same file there

    parts.select(key, F.col(text).cast("binary").alias(text)).sortWithinPartitions(key, text).foreachPartition(write)
    files.createNewFile(path(path_join(folder, "_SUCCESS")))
