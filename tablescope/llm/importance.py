"""Resample a corpus towards a target distribution by importance weights over hashed n-grams.

An n-gram's bucket gains by how much more frequent the bucket is in the target texts than in
the corpus; a document weighs the mean gain of its n-grams, and Gumbel noise drawn from its id
turns the weights into a sample without replacement. Within a record batch every distinct
n-gram is interned once in an open-addressed table of NumPy arrays: its 64-bit xxHash picks the
first slot, its bytes confirm each hit, and the slot holds its bucket and its count. Occurrences
carry slot numbers, through which gains are gathered for whole batches at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablescope.llm.common import read, written
from tablescope.llm.tokens import small_groups
from tablescope.operators.numbering import with_positions

BUCKETS = 10_000
WIDTH = 1  # longest n-gram, in words
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

# Words are runs of digits, letters and all characters beyond ASCII; A-Z are lower-cased.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class SlotTable:
    """Byte strings interned in open-addressed arrays: ``bucket`` and ``count`` by slot."""

    def __init__(self, grams: list[bytes], buckets: int):
        """Intern ``grams``; ``slot`` tells where each of them went."""
        number = len(grams)
        size = 1 << max(4, (2 * number).bit_length())
        self.key, self.owner = np.zeros(size, np.uint64), np.full(size, -1, np.int64)
        self.bucket, self.count = np.zeros(size, np.int32), np.zeros(size, np.int64)
        hashes = np.fromiter(map(xxh64_intdigest, grams), np.uint64, number)
        slot = (hashes & np.uint64(size - 1)).astype(np.int64)
        length = np.fromiter(map(len, grams), np.int64, number)
        start, data = np.cumsum(length) - length, b"".join(grams) + bytes(8)
        eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # eight bytes from every place on

        def same_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            alike = length[a] == length[b]
            todo, at = np.flatnonzero(alike), 0
            while len(todo):
                left = length[a[todo]] - at
                beyond = (8 * np.clip(8 - left, 0, 7)).astype(np.uint64)  # bits of the text that follows
                equal = (eight[start[a[todo]] + at] ^ eight[start[b[todo]] + at]) << beyond == 0
                alike[todo[~equal & (left > 0)]] = False
                todo, at = todo[equal & (left > 8)], at + 8
            return alike

        waiting = np.arange(number)
        while len(waiting):
            free = waiting[self.owner[slot[waiting]] < 0]
            self.owner[slot[free]] = free  # of several claims to a slot one stands
            self.key[slot[free]] = hashes[self.owner[slot[free]]]
            hit = self.key[slot[waiting]] == hashes[waiting]
            hit[hit] = same_bytes(waiting[hit], self.owner[slot[waiting[hit]]])
            waiting = waiting[~hit]
            slot[waiting] = (slot[waiting] + 1) & (size - 1)
        self.slot = slot
        np.add.at(self.count, slot, 1)
        for place in np.flatnonzero(self.owner >= 0).tolist():
            self.bucket[place] = crc32(grams[self.owner[place]]) % buckets


def word_grams(texts: list[str | None], width: int = WIDTH) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All runs of 1 to ``width`` words of the texts, and the numbers of runs and of words in each text."""
    grams, runs, words = [], [], []
    for text in texts:
        found = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
        before = len(grams)
        grams += found
        for n in range(2, width + 1):
            grams += [b" ".join(found[k : k + n]) for k in range(len(found) - n + 1)]
        runs.append(len(grams) - before)
        words.append(len(found))
    return grams, np.array(runs, np.int64), np.array(words, np.int64)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, width: int = WIDTH) -> np.ndarray:
    """N-grams in each bucket over all texts of ``docs``; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in small_groups(batches, "text"):
            table = SlotTable(word_grams(batch.column("text").to_pylist(), width)[0], buckets)
            np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed frequencies, floored."""
    own, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratio = lambda s, t: (t + 1.0) * own / ((s + 1.0) * wanted)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, width: int = WIDTH) -> DataFrame:
    """(doc_id, n_features, n_words, weight) of each document: the floored mean gain of its n-grams, 0 without any."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_groups(batches, "text"):
            grams, runs, words = word_grams(batch.column("text").to_pylist(), width)
            table = SlotTable(grams, len(shared.value))
            gain = np.append(0, np.cumsum(shared.value[table.bucket][table.slot]))
            ends = np.cumsum(runs)
            weight = (gain[ends] - gain[ends - runs]) // np.maximum(runs, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs), pa.array(words), pa.array(weight)], names=["doc_id", "n_features", "n_words", "weight"])

    rows = docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text")
    return rows.mapInArrow(weighed, "doc_id long, n_features long, n_words long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, width: int = WIDTH) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more, by importance for the ``target`` texts.

    One row per document of ``docs``: doc_id, n_features, weight, score and rank, which is null for
    documents that are not drawn. Ties in score go to the smaller doc_id, a null id last. Rows
    that repeat an id are documents of their own with the same noise. An empty table gives no
    rows, and without target texts all buckets are judged against equal frequencies.
    """
    gains = bucket_gains(bucket_counts(docs, width=width), bucket_counts(target, width=width))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    noise = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = written(weigh(docs, gains, width).withColumn("score", score), "scores")

    usable = F.col("n_words") >= least_words
    # Scores are whole numbers within some ten thousand, so a row for each of them settles the cut.
    levels = scored.where(usable).groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = written(levels.withColumn("reached", F.sum("count").over(higher)), "levels")
    wanted = (levels.agg(F.sum("count")).first()[0] or 0) * percent // 100
    cut = levels.where(F.col("reached") >= wanted).agg(F.max("score")).first()[0]
    out = ["doc_id", "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*out, none)
    near = usable & (F.col("score") >= cut)
    placed = with_positions(scored.where(near).select(out), [F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    drawn = placed.select(*out, F.when(F.col("place") <= wanted, F.col("place")).alias("rank"))
    return drawn.unionByName(scored.where(~near).select(*out, none))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of the documents that is most like the benchmark texts."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
