"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks. Every output shard draws
multinomial counts of blocks by source; a source's slots, numbered through all shards, map to
its blocks by a pseudorandom permutation of their indexes, a new one for each pass over the
source. Drawing by index keeps repeats even: no block comes a third time before all others
have come twice. The drawn slots are then joined with the documents by block index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import SPACES, WORD, let, read, running_start, with_keys, written
from tablescope.llm.shingles import mix as scramble

WEIGHTS = (5, 2, 1)
SHARE = 1.5  # words of the mix for each word of the corpus
MOST_REPEATS = 2
BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 16
MOST_SHARDS = 10_000  # larger corpora get larger shards, as the draws of all shards pass through the driver


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words to take from each source: shares by weight, at most twice the source's own size.

    Weights repeat over the sources in code point order, null last. What a full source leaves
    over is shared among the others by weight, until none exceeds its limit. The result keeps
    that order of the sources, which numbers them for the draws.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[k % len(WEIGHTS)] for k, s in enumerate(names)}
    left, open_, targets = SHARE * sum(sizes.values()), names, {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > MOST_REPEATS * sizes[s]]
        for s in full or open_:
            targets[s] = float(MOST_REPEATS * sizes[s]) if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return {s: targets[s] for s in names}


def draw_counts(slots: np.ndarray, shard_blocks: int, seed: int) -> Iterator[np.ndarray]:
    """Multinomial counts by source for each shard, given that all shards use up ``slots`` exactly."""
    random, left = np.random.default_rng(seed), slots.astype(np.int64)
    while left.any():
        want, drawn = min(shard_blocks, int(left.sum())), np.zeros_like(left)
        while (short := want - int(drawn.sum())) > 0:
            rest = left - drawn
            drawn += np.minimum(random.multinomial(short, rest / rest.sum()), rest)
        left = left - drawn
        yield drawn


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Place of each index under a pseudorandom permutation of 0 .. size - 1 (a Feistel network)."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():  # places beyond the size are permuted again until they fall inside
        a, b = out[todo] >> half, out[todo] & low
        for turn in range(4):
            a, b = b, a ^ (scramble(b + np.uint64(((seed * 4 + turn) * 0x9E3779B9 + 1) % (1 << 64))) & low)
        out[todo] = (a << half) | b
        todo[todo] = out[todo] >= size
    return out.astype(np.int64)


def _slots(parts: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """Blocks that each shard takes of each source, from its first slot there and its count."""
    for part in parts:
        for row in part.itertuples(index=False):
            end = row.first_slot + row.drawn
            for start in range(row.first_slot, end, SHARD_BLOCKS):
                slot = np.arange(start, min(start + SHARD_BLOCKS, end))
                turn, index = slot // row.blocks, slot % row.blocks
                block = np.empty_like(index)
                for t in np.unique(turn):
                    block[turn == t] = permuted(index[turn == t], row.blocks, (seed << 26) + int(row.source_id) * 64 + int(t))
                yield pd.DataFrame({"shard": row.shard, "source_id": row.source_id, "turn": turn, "block": block})


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs``: its documents, and the parts of them that it takes.

    Documents: doc_id, size (words), source_size, target (of its source), source_id and first
    (its place among its source's words). Parts: shard, turn, source_id, first, and the words
    of the document that are taken, from ``word`` on, ``length`` of them. Rows that share a
    doc_id are one document; null sources form one source; a text without words has no parts.
    The same rows and seed give the same mix. Sources are weighed one by one, so they are few,
    and one row for each comes to the driver, like the counts that a shard draws.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", F.struct("source", size.alias("size")).alias("s")).groupBy("doc_id").agg(F.min("s").alias("s"))
    sized = written(sized.select("doc_id", "s.source", "s.size"), "sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes)
    names = list(targets)
    blocks = np.array([-(-sizes[s] // block_words) for s in names], np.int64)
    full = np.array([sizes[s] / max(1, b) for s, b in zip(names, blocks, strict=True)])  # words of a mean block
    slots = np.minimum(np.rint([targets[s] for s in names] / np.maximum(full, 1)), MOST_REPEATS * blocks).astype(np.int64)

    table = spark.createDataFrame(
        [(k, s, sizes[s], targets[s]) for k, s in enumerate(names)], "source_id long, _source string, source_size long, target double"
    )
    known = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    known = written(running_start(known, ["source_id"], F.col("size"), ["doc_id"], "first"), "places")

    shard_blocks = max(shard_blocks, -(-int(slots.sum()) // MOST_SHARDS))
    first, draws = np.zeros(len(names), np.int64), []
    for shard, drawn in enumerate(draw_counts(slots, shard_blocks, seed)):
        draws += [(shard, k, int(first[k]), int(n), int(blocks[k])) for k, n in enumerate(drawn) if n]
        first = first + drawn
    draws = spark.createDataFrame(draws, "shard long, source_id long, first_slot long, drawn long, blocks long")
    draws = draws.repartition("shard", "source_id")
    taken = draws.mapInPandas(lambda parts: _slots(parts, seed), "shard long, source_id long, turn long, block long")

    begin, last = F.floor(F.col("first") / block_words), F.floor((F.col("first") + F.col("size") - 1) / block_words)
    inside = known.where("size > 0").select("source_id", "first", "size", F.explode(F.sequence(begin, last)).alias("block"))
    word = F.greatest(F.col("block") * block_words - F.col("first"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("first"), F.col("size"))
    parts = inside.withColumn("word", word).withColumn("length", end - word)
    # The drawn blocks grow with the corpus but look small to Spark, which would broadcast them.
    parts = parts.join(taken.hint("merge"), ["source_id", "block"])
    return known, parts.select("shard", "turn", "source_id", "first", "word", "length")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: a row for each pass over a document, with the words taken in it.

    A text that a pass takes whole stays as it is; of others, the words taken are joined by
    blanks. Documents without words, or that the mix leaves out, are absent. Every row is a
    document of its own, whatever its doc_id; rows that are equal throughout should be one.
    """
    keyed = with_keys(docs)
    known, parts = mix_sources(keyed.select(F.col("key").alias("doc_id"), "row.text", "row.source"))
    ordered = F.sort_array(F.collect_list(F.struct("word", "length")))
    passes = parts.groupBy("source_id", "first", "turn").agg(ordered.alias("parts"), F.sum("length").alias("taken"))
    passes = passes.join(known.where("size > 0"), ["source_id", "first"])
    passes = written(passes.select(F.col("doc_id").alias("key"), "parts", (F.col("taken") == F.col("size")).alias("whole")), "passes")
    cut = let(
        F.array_remove(F.split("row.text", SPACES), ""),
        lambda w: F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(w, (p["word"] + 1).cast("int"), p["length"].cast("int")))), " "),
    )
    text = F.when(F.col("whole"), F.col("row.text")).otherwise(cut)
    rows = keyed.join(passes, "key").select("row", text.alias("new_text"))
    changed = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("new_text").cast(docs.schema["n_chars"].dataType)
    return rows.select([changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of the corpus takes, repeats counted."""
    known, parts = mix_sources(read(spark, folder, "documents"))
    taken = parts.groupBy("source_id", "first").agg(F.sum("length").alias("taken")).withColumn("filled", F.lit(True))
    return (
        known.withColumn("filled", F.col("size") > 0)
        .join(taken, ["source_id", "first", "filled"], "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
