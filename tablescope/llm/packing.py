"""Best-fit packing of token pieces into sequences of fixed capacity.

Best fit, largest pieces first, run in bulk. Pieces of one length are interchangeable, and
so are gaps of one size; kept sorted by size, both sides are runs of equal entries, at most
``capacity`` of them however large the corpus is. A round places all pieces of one length:
a sweep over the gaps from the smallest that holds such a piece upwards gives each gap as
many pieces as fit, the k-th piece to the k-th place, opens new sequences for the rest, and
updates the gaps. The rounds therefore need only the count of pieces by length. The pieces
themselves are ranked within their length by Spark, a frequent length being spread over
many tasks, and each finds its place by its rank in the broadcast table of runs.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.common import read, running_start, short_list, written
from tablescope.llm.tokens import token_pieces, tokenizer_file

CAPACITY = 2048


def place_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, end rank, first sequence, sequences, offset).

    The piece of rank r in a run lies in sequence ``first + (r - first rank) % sequences``, at
    ``offset`` plus one length for each full turn over the run's sequences.
    """
    gaps: list[tuple[int, int, int]] = []  # (size, first sequence, number of sequences), sorted
    opened, runs = 0, []
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        at = next((k for k, gap in enumerate(gaps) if gap[0] >= length), len(gaps))
        gaps, waiting = gaps[:at], deque(gaps[at:])
        while rank < end:
            if waiting:
                size, first, number = waiting.popleft()
            else:
                size, first, number = capacity, opened, max(1, (end - rank) // (capacity // length))
                opened += number
            each = min(size // length, end - rank)
            used = min(number, (end - rank) // each)
            if used < number:
                waiting.appendleft((size, first + used, number - used))
            runs.append((length, rank, rank + used * each, first, used, capacity - size))
            rank += used * each
            if size > each * length:
                gaps.append((size - each * length, first, used))
        gaps = sorted([*gaps, *waiting])
    return runs


def placed(ranked: DataFrame, counts: dict[int, int], capacity: int) -> DataFrame:
    """Sequence and offset of pieces that carry ``_at``, their rank among the pieces of the same length."""
    runs = ranked.sparkSession.createDataFrame(
        place_runs(counts, capacity), "_length long, _rank long, _end long, _sequence long, _number long, _offset long"
    )
    turn = F.col("_at") - F.col("_rank")
    here = (F.col("length") == F.col("_length")) & (F.col("_at") >= F.col("_rank")) & (F.col("_at") < F.col("_end"))
    return (
        ranked.join(F.broadcast(runs), here)  # a few runs for each length, whatever the size of the corpus
        .withColumn("sequence_id", F.col("_sequence") + turn % F.col("_number"))
        .withColumn("offset", F.col("_offset") + F.floor(turn / F.col("_number")) * F.col("length"))
        .drop("_at", *runs.columns)
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, and any more columns).

    Lengths lie between 1 and ``capacity``. The pieces of a sequence follow each other without
    a gap from offset 0. An empty table stays empty; repeated rows are pieces of their own.
    """
    pieces = written(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    return placed(running_start(pieces, ["length"], F.lit(1), ["doc_id", "piece"], "_at"), counts, capacity)


def pack_whole(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pack`` for the pieces of one ``token_pieces`` table with their ids, which stay where they are written.

    Each task has counted its pieces by length. Summed over the tasks, these counts give every
    piece its rank, so neither a sort nor a shuffle moves the ids. Only if the counts are too
    many for a broadcast do the ids meet them through a shuffle.
    """
    pieces = written(pieces, "whole-pieces")
    tasks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = written(tasks.withColumn("_first", F.coalesce(F.sum("_pieces").over(earlier), F.lit(0))), "task-counts")
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("_pieces").alias("n")).collect()}
    first = short_list(tasks.drop("_pieces"))
    ranked = pieces.join(first, ["length", "task"]).withColumn("_at", F.col("_first") + F.col("nth"))
    return placed(ranked, counts, capacity).select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces: sequence_id, length, doc_ids and ids, in the order of their offsets.

    A group is one sequence, so it never exceeds the capacity.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("p")).select(
        "sequence_id", "length", F.col("p.doc_id").alias("doc_ids"), F.expr("aggregate(p, cast('' AS binary), (a, x) -> concat(a, x.ids))").alias("ids")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole corpus into sequences of 2048 tokens; each piece with a checksum of its ids."""
    pieces = token_pieces(read(spark, folder, "documents"), tokenizer_file(), CAPACITY)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "task", "nth"), CAPACITY)
