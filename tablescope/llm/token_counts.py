"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change row carries a text and a sign: +1 for an insert, -1 for a delete; a revised document
is its old text with -1 and its new one with +1. Each batch of changes is counted, summed by
key and stored as one small folder of deltas. Totals are the sum of all deltas, so nothing
that was counted before is read again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.tokens import small_groups, word_encoder
from tablescope.session import path_join
from tablescope.sources.written import write_one_file

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(rows: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """(sign, source, lang, tokenizer, tokens) of each text, once for each tokenizer version.

    ``tokenizers`` maps a version's name to its vocabulary file. A null text has no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_groups(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for name, path in tokenizers.items():
                found = pa.array([len(ids) // 4 for ids in word_encoder(path)(texts)], pa.int64())
                columns = [batch.column("sign"), batch.column("source"), batch.column("lang"), pa.array([name] * len(texts), pa.string()), found]
                yield pa.RecordBatch.from_arrays(columns, names=["sign", *KEYS, "tokens"])

    rows = rows.selectExpr("cast(sign AS int) AS sign", "source", "lang", "text")
    return rows.mapInArrow(count, "sign int, source string, lang string, tokenizer string, tokens long")


class TokenRollup:
    """Totals in a folder that all machines share, one subfolder per committed batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        jvm = spark.sparkContext._jvm
        self.path = lambda *parts: jvm.org.apache.hadoop.fs.Path(path_join(folder, *parts))
        self.files = self.path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def commit(self, batch: str, changes: DataFrame, tokenizers: dict[str, str]) -> bool:
        """Add a batch of changes (sign, source, lang, text) to the totals, once.

        The deltas are written aside and appear by one rename, so a failed attempt leaves no
        trace in the totals, and a batch that is sent again changes nothing (returns False).
        One writer at a time commits a batch of a given name.
        """
        done = self.path("batches", f"batch={batch}")
        if self.files.exists(done):
            return False
        signed = F.col("sign").cast("long")
        deltas = count_tokens(changes, tokenizers).groupBy(*KEYS).agg(F.sum(signed).alias("documents"), F.sum(signed * F.col("tokens")).alias("tokens"))
        attempt = path_join("attempts", uuid.uuid4().hex)
        write_one_file(deltas, path_join(self.folder, attempt))
        self.files.mkdirs(self.path("batches"))
        if not self.files.rename(self.path(attempt), done):
            raise RuntimeError(f"batch {batch} could not be committed in {self.folder}")
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents, tokens; keys whose documents are all gone are absent.

        Null sources and languages are keys of their own. At least one batch must be committed.
        """
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        deltas = self.spark.read.schema(f"{schema}, batch string").parquet(path_join(self.folder, "batches"))
        sums = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 OR tokens <> 0")
