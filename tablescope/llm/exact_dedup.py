"""Exact duplicates of whole texts, with the most frequent texts split off before the shuffle.

Texts are compared by the SHA-256 of their form with every run of white space made one
blank. One pass of Misra-Gries counters (``DataFrame.freqItems``) finds every digest that
may hold more than ``support`` of all rows; their true counts and smallest ids are taken in
a second pass, and this table of at most ``1 / support`` rows is broadcast. Copies of
frequent texts are thereby settled where they are read. The remaining digests, none of
them frequent, meet in an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import SPACES, read, short_list, with_keys, written

DUPLICATES_SQL = """
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """Hexadecimal SHA-256 of a text with each run of white space replaced by one blank."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ").cast("binary"), 256)


def duplicate_groups(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the smallest doc_id stays. A null text counts as an empty one. A null
    doc_id never stays for others, unless every copy lacks an id; then all of them stay.
    Rows that repeat a doc_id with the same text are one document and share its verdict.
    An empty table gives no rows; further columns of ``docs`` are ignored.
    """
    return _groups(docs.select("doc_id", "text"), support)


def _groups(docs: DataFrame, support: float) -> DataFrame:
    """``duplicate_groups``, with all columns of ``docs`` but the text."""
    own = [c for c in docs.columns if c != "text"]
    rows = written(docs.select(*own, F.unhex(text_digest(F.col("text"))).alias("digest")), "digests")
    frequent = (
        rows.select(F.hex("digest").alias("digest"))
        .freqItems(["digest"], support)
        .select(F.explode("digest_freqItems").alias("digest"))
        .select(F.unhex("digest").alias("digest"))
    )
    smallest = (F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    winners = written(rows.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest").agg(*smallest), "frequent")
    split = rows.join(F.broadcast(winners), "digest", "left")
    settled = split.where(F.col("group_size").isNotNull())
    rest = rows.join(F.broadcast(winners), "digest", "left_anti")
    shuffled = rest.join(rest.groupBy("digest").agg(*smallest), "digest")
    return settled.unionByName(shuffled).select(
        *own,
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """``docs`` with one row for each text: of the smallest doc_id that has it, or of none if all lack one.

    Rows that repeat both id and text are reduced to one as well.
    """
    keyed = with_keys(docs)
    groups = written(_groups(keyed.select("key", "row.doc_id", "row.text"), support).where("group_size > 1"), "groups")
    stay = groups.where("kept").groupBy("text_sha256", "key").agg(F.count(F.lit(1)).alias("n"))
    stay = written(stay.groupBy("text_sha256").agg(F.min(F.struct("key", "n")).alias("s")).select("s.*"), "first-copies")
    dropped = groups.select("key").distinct().join(stay.where("n = 1"), "key", "left_anti")
    rest = keyed.join(short_list(written(dropped, "copies")), "key", "left_anti")
    repeated = stay.where("n > 1").select("key")
    if not repeated.isEmpty():  # rows that are equal throughout
        rest = rest.unionByName(keyed.join(short_list(repeated), "key", "left_semi").dropDuplicates(["key"]))
    return rest.select("row.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group every document of the corpus with its exact copies."""
    return duplicate_groups(read(spark, folder, "documents"))
