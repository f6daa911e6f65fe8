"""Near duplicates by a chosen-path set similarity join over word shingles.

Texts with equal shingle sets are first folded into one. The rest are grown into trees: a
node holds texts that agree on the minwise shingles chosen along its path. A node that is
still large is first compared with a few of its own texts, which settles large families of near
copies at once: only texts outside the family still have to meet its members. With many of
those left, it branches again, on two further minwise values picked by the node itself.
A small node is compared exhaustively on the full sets. Each tree starts from its own minwise value, so the
chance that a similar pair is parted in all trees falls geometrically with their number.
The number of trees, their branching and the first look at sketches follow from the
similarity that is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.common import read, short_list, with_keys, written
from tablescope.llm.shingles import mix, shingle_sets
from tablescope.llm.tokens import small_groups
from tablescope.operators.components import components

SKETCH = 64  # minwise values kept as one byte each, for branching and for a first look at pairs
MOST_TEXTS = 2000  # of a small node
MOST_SHINGLES = 2_000_000  # of a small node
PIVOTS = 8  # texts of a large node that all others are compared with first
PERCENT = 85
STAGE_PERCENT = 80  # for training data, where a near copy left in costs more than a text left out
MISS = 1e-5  # chance to lose a pair at the threshold in all trees, if its nodes branch to the full depth


def miss_rate(percent: int, trees: int, depth: int) -> float:
    """Chance that ``trees`` trees, branching ``depth`` times, all part a pair at the threshold.

    All trees branch on the same minwise values, so the chance is taken for each number of
    them that the pair may share.
    """
    share, missed = percent / 100, 0.0
    for k in range(SKETCH + 1):
        together = 1.0
        for _ in range(depth):
            together = 1 - (1 - k / SKETCH * together) ** 2
        missed += comb(SKETCH, k) * share**k * (1 - share) ** (SKETCH - k) * (1 - share * together) ** trees
    return missed


def tree_count(percent: int, depth: int) -> int:
    """The fewest trees that miss a pair at the threshold with a chance of at most ``MISS``."""
    return next(trees for trees in range(1, 1000) if miss_rate(percent, trees, depth) <= MISS)


def least_equal(percent: int) -> int:
    """Sketch bytes in which a pair at the threshold agrees, but for a chance of at most a tenth of ``MISS``."""
    share, below, k = percent / 100, 0.0, 0
    while (below := below + comb(SKETCH, k) * share**k * (1 - share) ** (SKETCH - k)) <= MISS / 10:
        k += 1
    return k


def _sketch(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(7).integers(0, 1 << 63, trees + SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in small_groups(batches, "text"):
        shingles, counts = shingle_sets(batch.column("text").to_pylist())
        full = counts > 0
        starts = (np.cumsum(counts) - counts)[full]
        minwise = np.zeros((len(counts), trees + SKETCH), np.uint64)
        digest = np.zeros((len(counts), 2), np.uint64)
        if len(shingles):
            for k, factor in enumerate(factors):
                minwise[full, k] = np.minimum.reduceat(shingles * factor, starts)
            for k in range(2):
                digest[full, k] = np.add.reduceat(mix(shingles ^ factors[k]), starts)
        roots = mix(minwise[:, :trees]).view(np.int64)
        bytes_ = (mix(minwise[:, trees:]) & np.uint64(255)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(counts),
                pa.array(digest[:, 0].view(np.int64)),
                pa.array(digest[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, roots.size + 1, trees, dtype=np.int32), roots.ravel()),
                pa.array([row.tobytes() for row in bytes_], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "digest_a", "digest_b", "roots", "sketch"],
        )


def _cells(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Split each node into cells of texts that ``least`` equal sketch bytes link; texts without a partner go."""
    for batch in batches:
        out = []
        for ids, joined in zip(batch.column("ids").to_pylist(), batch.column("sketches").to_pylist(), strict=True):
            ids, sketch = np.array(ids), np.frombuffer(b"".join(joined), np.uint8).reshape(-1, SKETCH)
            waiting = np.ones(len(ids), bool)
            for seed in range(len(ids)):
                if not waiting[seed]:
                    continue
                waiting[seed], cell, front = False, [seed], [seed]
                while front and waiting.any():
                    rest = np.flatnonzero(waiting)
                    near = rest[(sketch[rest] == sketch[front.pop()]).sum(axis=1) >= least].tolist()
                    waiting[near] = False
                    cell += near
                    front += near
                if len(cell) > 1:
                    out.append(np.sort(ids[cell]))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.int64()))], names=["cell"])


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare all texts of a cell on their full shingle sets; link each to the smallest id it reaches."""
    for batch in batches:
        a, b = [], []
        for docs in batch.column("docs"):
            docs = docs.values
            ids = docs.field("doc_id").to_pylist()
            shingles, counts = shingle_sets(docs.field("text").to_pylist())
            numbers = np.unique(shingles, return_inverse=True)[1]
            starts = np.cumsum(counts) - counts
            label = np.arange(len(ids))
            for k in range(len(ids) - 1):
                if (label[k + 1 :] == label[k]).all():
                    continue
                own = np.zeros(len(shingles), np.int32)
                own[numbers[starts[k] : starts[k] + counts[k]]] = 1
                shared = np.add.reduceat(own[numbers[starts[k + 1] :]], starts[k + 1 :] - starts[k + 1])
                similar = k + 1 + np.flatnonzero(100 * shared >= percent * (counts[k] + counts[k + 1 :] - shared))
                if len(similar):
                    met = np.unique(label[np.append(similar, k)])
                    label[np.isin(label, met)] = met[0]
            least = {}
            for x, i in zip(label.tolist(), ids, strict=True):
                least[x] = min(i, least.get(x, i))
            for x, i in zip(label.tolist(), ids, strict=True):
                if least[x] != i:
                    a.append(i)
                    b.append(least[x])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _links_between(leaves: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among the texts of each small node of ``leaves`` (node, doc_id)."""
    # Comparing takes far more time than its few bytes suggest, so both steps are dealt to all tasks.
    tasks, least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), least_equal(percent)
    leaves = leaves.join(sketches.select("doc_id", "sketch"), "doc_id")
    nodes = leaves.repartition(tasks, "node").groupBy("node").agg(F.collect_list(F.struct("doc_id", "sketch")).alias("m"))
    nodes = nodes.select(F.col("m.doc_id").alias("ids"), F.col("m.sketch").alias("sketches"))
    cells = nodes.mapInArrow(lambda batches: _cells(batches, least), "cell array<long>").distinct()
    inside = short_list(written(cells.select(F.xxhash64("cell").alias("cell"), F.explode("cell").alias("doc_id")), "cells"))
    whole = texts.join(inside, "doc_id").repartition(tasks, "cell").groupBy("cell").agg(F.collect_list(F.struct("doc_id", "text")).alias("docs"))
    return written(whole.select("docs").mapInArrow(lambda batches: _links(batches, percent), "a long, b long"), "links")


def _parts(n, weight):
    """Blocks that a node of ``n`` texts and ``weight`` shingles is cut into, each half as large as a small node."""
    return F.ceil(2 * F.greatest(n / MOST_TEXTS, weight / MOST_SHINGLES)).cast("int")


def _block(parts):
    return F.pmod(F.xxhash64("doc_id"), parts).cast("int")


def _grow(texts: DataFrame, depth: int, links_between) -> DataFrame:
    """All links of all trees, from (doc_id, n_shingles, roots, sketch)."""
    members = texts.select("doc_id", "n_shingles", F.posexplode("roots").alias("tree", "value"))
    members = members.select(F.xxhash64("tree", "value").alias("node"), "doc_id", "n_shingles")
    leaves, links, family = [], [], None
    for level in range(depth + 1):
        members = written(members, "members")
        size = (F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("weight"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
        nodes = members.groupBy("node").agg(*size).where("n > 1")
        # Trees often end in nodes with the same texts; one of them is enough.
        nodes = written(nodes.groupBy("n", "weight", "who").agg(F.min("node").alias("node")), "nodes")
        is_small = (F.col("n") <= MOST_TEXTS) & (F.col("weight") <= MOST_SHINGLES) | (F.col("n") == 2)
        leaves.append(members.join(nodes.where(is_small).select("node"), "node").select("node", "doc_id"))
        large = nodes.where(~is_small).select("node", "n", "weight")
        if large.isEmpty():
            break
        members = written(members.join(large, "node"), "large")
        if family is None:
            links.append(links_between(_with_pivots(members)))
            family = components(links[0]).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
            family = written(family, "families")
        members, settled = _outside_families(members, family)
        leaves.append(settled)
        if level < depth:
            members = _branch(members, texts)
        else:
            leaves.append(_blocks(members))
    return reduce(DataFrame.unionByName, [links_between(reduce(DataFrame.unionByName, leaves)), *links])


def _with_pivots(members: DataFrame) -> DataFrame:
    """Large nodes cut into blocks that all hold the same few texts of their node."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("node", "doc_id"), "doc_id"))
    rows = members.withColumn("parts", _parts(F.col("n"), F.col("weight")))
    pivots = rows.withColumn("rank", rank).where(F.col("rank") <= PIVOTS)
    pivots = pivots.select("node", "doc_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("block"))
    rows = rows.select("node", "doc_id", _block(F.col("parts")).alias("block")).unionByName(pivots).distinct()
    return rows.select(F.xxhash64("node", "block").alias("node"), "doc_id")


def _outside_families(members: DataFrame, family: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Large nodes that still have to branch, and small nodes in which the others' last pairs meet.

    Members of a node's largest family are linked already. With few texts outside it, these join
    every block of the family; with none, nothing is left to compare.
    """
    rows = members.join(family, "doc_id", "left").withColumn("family", F.coalesce("family", "doc_id"))
    groups = rows.groupBy("node", "family").agg(F.count(F.lit(1)).alias("k"), F.sum("n_shingles").alias("w"))
    core = groups.groupBy("node").agg(F.max(F.struct("k", "w", "family")).alias("core"))
    rows = rows.join(written(core, "cores"), "node")
    others, weight = F.col("n") - F.col("core.k"), F.col("weight") - F.col("core.w")
    few = (others <= MOST_TEXTS // 2) & (weight <= MOST_SHINGLES // 2)
    parts = _parts(F.col("core.k"), F.col("core.w"))
    blocks = F.when(F.col("family") == F.col("core.family"), F.array(_block(parts))).otherwise(F.sequence(F.lit(0), parts - 1))
    settled = rows.where(few & (others > 0)).select("node", "doc_id", F.explode(blocks).alias("block"))
    settled = settled.select(F.xxhash64("node", F.lit("family"), "block").alias("node"), "doc_id")
    return rows.where(~few).select(members.columns), settled


def _branch(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Divide nodes by two of their texts' minwise values, chosen anew by each node."""
    choice = F.explode(F.array(F.lit(0), F.lit(1))).alias("branch")
    rows = members.select("node", "doc_id", "n_shingles", choice).join(texts.select("doc_id", "sketch"), "doc_id")
    place = F.pmod(F.xxhash64("node", "branch"), F.lit(SKETCH)).cast("int")
    value = F.substring("sketch", place + 1, F.lit(1))
    return rows.select(F.xxhash64("node", "branch", value).alias("node"), "doc_id", "n_shingles")


def _blocks(members: DataFrame) -> DataFrame:
    """Cut nodes that stayed large into blocks and pair the blocks, so that every two texts still meet."""
    rows = members.withColumn("parts", _parts(F.col("n"), F.col("weight"))).withColumn("own", _block(F.col("parts")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "doc_id")


def near_groups(docs: DataFrame, depth: int = 6, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of five-word shingles have a similarity of
    ``percent`` or more; component_id is the smallest doc_id that links reach, and that document is kept.
    A document without words has no shingles and no links. Null doc_ids are linked with
    nothing and kept. Rows that repeat a doc_id are one document; an empty table gives no rows.
    """
    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, roots array<long>, sketch binary"
    texts = docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text")
    trees = tree_count(percent, depth)
    sketches = written(texts.mapInArrow(lambda batches: _sketch(batches, trees), schema), "sketches")
    same = ["digest_a", "digest_b"]
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = written(usable.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "sets")
    distinct = usable.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    distinct = written(distinct.select("doc_id", "n_shingles", "roots", "sketch"), "distinct")

    reached = components(_grow(distinct, depth, lambda leaves: _links_between(leaves, distinct, texts, percent)))

    joined = first.join(reached.withColumnRenamed("node", "first_id"), "first_id", "left")
    joined = joined.select(*same, F.coalesce("component", "first_id").alias("component_id"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", *same)
        .join(joined, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, linked from a similarity of 0.8.

    The smallest doc_id of a group stays; rows without one are compared like all others, and
    stay only if their whole group has none.
    """
    keyed = with_keys(docs).select(F.col("key.a").alias("key"), "row")
    groups = near_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"), percent=STAGE_PERCENT)
    members = groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(keyed.select("key", "row.doc_id"), "key")
    members = written(members, "members")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    first = members.groupBy("component_id").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    dropped = members.join(first, "component_id").where(F.col("key") != F.col("first.key")).select("key")
    return keyed.join(short_list(written(dropped, "near-copies")), "key", "left_anti").select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of the corpus that are near copies of each other."""
    return near_groups(read(spark, folder, "documents"))
