"""Reference (foreign-key) discovery: candidate targets, value overlap, all-pairs overlap.

Overlap is always measured on distinct non-null values. Each column is first reduced
to its distinct values with a partial aggregate per task (a value held by a third
of all rows becomes one row per task), then sets are intersected with equi-joins on
the value. Values meet only within one comparison family and are first put in one
canonical type per family, so columns of different widths compare by value:

* integer: bigint;
* fractional: double, with -0.0 read as 0.0 (Spark also treats every NaN as one value), and the
  exact digits of decimals that no double holds;
* string: the text as stored (case and blanks matter);
* temporal: timestamp without zone (a date is its midnight).

Pairs of columns from different families are not comparable and get null overlap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.like import like
from tablescope.functions.types import family, type_text
from tablescope.operators.keys import FK, PK, UNIQUE, pk_candidates, schema_inventory
from tablescope.operators.profile import ColumnNotFoundError, ColumnRef, column_refs


def canonical_value(c: Column, dt: T.DataType) -> Column | None:
    """The column's values in the canonical type of its family, or None if not comparable."""
    fam = family(dt)
    if fam == "integer":
        return c.cast("bigint")
    if fam == "fractional":
        d = c.cast("double")
        digits = F.lit("")
        if isinstance(dt, T.DecimalType) and dt.precision > 15:
            text = c.cast("string")
            text = F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)
            digits = F.when(d.try_cast(dt) == c, digits).otherwise(text)
        value = F.struct(F.when(d == 0.0, F.lit(0.0)).otherwise(d).alias("near"), digits.alias("digits"))
        return F.when(c.isNotNull(), value)
    if fam == "string":
        return c.cast("string")
    if fam == "temporal":
        return c.cast("timestamp_ntz")
    if isinstance(dt, (T.BooleanType, T.BinaryType)):
        return c  # countable, though no other column is compared with it
    return None


def distinct_values(df: DataFrame, ref: ColumnRef) -> DataFrame:
    """Distinct non-null values (column ``v``) of one column in its canonical type."""
    v = canonical_value(F.col(f"`{ref.name}`"), ref.dtype)
    if v is None:
        raise ValueError(f"column {ref.table}.{ref.name} of type {type_text(ref.dtype)} has no comparable values")
    return df.select(v.alias("v")).where(F.col("v").isNotNull()).distinct()


def percentage(part: Column, whole: Column) -> Column:
    """round(100 * part / whole, 2), null when whole is 0 or null."""
    return F.when(whole > 0, F.round(part * 100.0 / whole, 2)).cast("double")


def value_overlap(source: DataFrame, source_ref: ColumnRef, target: DataFrame, target_ref: ColumnRef) -> DataFrame:
    """One row: source_distinct, target_distinct, overlap_count, overlap_percentage.

    A full outer join of the two distinct sets on the value gives all three counts in
    one aggregate. Overlap and percentage are null when the source has no value or the
    two columns are of different families.
    """
    comparable = family(source_ref.dtype) == family(target_ref.dtype) and family(source_ref.dtype) != "other"
    s = distinct_values(source, source_ref)
    t = distinct_values(target, target_ref)
    if comparable:
        both = s.withColumn("s", F.lit(1)).join(t.withColumn("t", F.lit(1)), "v", "full_outer")
    else:
        # No value is shared across families: count each side from a tagged union.
        both = s.select(F.lit(1).alias("s"), F.lit(None).cast("int").alias("t")).unionByName(
            t.select(F.lit(None).cast("int").alias("s"), F.lit(1).alias("t"))
        )
    agg = both.agg(
        F.count("s").cast("bigint").alias("source_distinct"),
        F.count("t").cast("bigint").alias("target_distinct"),
        F.count(F.when(F.col("s").isNotNull() & F.col("t").isNotNull(), 1)).cast("bigint").alias("overlap_count"),
    )
    overlap = F.when((F.col("source_distinct") > 0) & F.lit(comparable), F.col("overlap_count"))
    return agg.select(
        "source_distinct",
        "target_distinct",
        overlap.cast("bigint").alias("overlap_count"),
        percentage(overlap, F.col("source_distinct")).alias("overlap_percentage"),
    )


def overlap_counts(
    source: DataFrame, source_ref: ColumnRef, targets: list[tuple[int, DataFrame, ColumnRef]]
) -> tuple[int, DataFrame]:
    """Distinct source values found in each target column, all targets in one join.

    ``targets`` holds (candidate id, table frame, column). Returns the source's distinct
    count and a frame (cid, overlap_count) for the comparable targets. Each target
    contributes its distinct values tagged with its id; one equi-join on the value
    against the source's distinct values counts hits per id. Both sides are distinct
    per id, so a value fans out to at most one row per target column.
    """
    fam = family(source_ref.dtype)
    src = distinct_values(source, source_ref)
    source_distinct = src.count()
    same = [(cid, df, ref) for cid, df, ref in targets if family(ref.dtype) == fam and fam != "other"]
    spark = source.sparkSession
    if not same or source_distinct == 0:
        return source_distinct, spark.createDataFrame([], "cid int, overlap_count bigint")
    tagged = reduce(
        lambda a, b: a.unionByName(b),
        [distinct_values(df, ref).select(F.lit(cid).alias("cid"), "v") for cid, df, ref in same],
    )
    hits = tagged.join(src, "v").groupBy("cid").agg(F.count(F.lit(1)).cast("bigint").alias("overlap_count"))
    return source_distinct, hits


def integer_columns(tables: dict[str, DataFrame]) -> list[ColumnRef]:
    return [r for t, df in tables.items() for r in column_refs(t, df) if family(r.dtype) == "integer"]


def value_columns(tables: dict[str, DataFrame], refs: list[ColumnRef]) -> DataFrame:
    """(cids, n): how many distinct non-null values occur in exactly the columns ``cids``.

    ``cids`` are indexes in ``refs``, whose columns share a family and so one canonical type.
    Each table is read once and each value is grouped once, with its columns as bits of a
    few integers, so a hot value is folded before the shuffle and no value is joined.
    """
    words = range(-(-len(refs) // 63))
    pieces = []
    for table in dict.fromkeys(r.table for r in refs):
        pairs = [
            F.struct(
                canonical_value(F.col(f"`{r.name}`"), r.dtype).alias("v"),
                *[F.lit(1 << cid % 63 if cid // 63 == w else 0).cast("long").alias(f"bits{w}") for w in words],
            )
            for cid, r in enumerate(refs)
            if r.table == table
        ]
        pieces.append(tables[table].select(F.inline(F.array(*pairs))))
    bits = [f"bits{w}" for w in words]
    values = reduce(DataFrame.unionByName, pieces).where("v IS NOT NULL").groupBy("v").agg(*[F.bit_or(b).alias(b) for b in bits])
    is_in = lambda cid: F.col(f"bits{cid // 63}").bitwiseAND(F.lit(1 << cid % 63).cast("long")) != 0
    cids = F.array_compact(F.array(*[F.when(is_in(cid), F.lit(cid)) for cid in range(len(refs))]))
    return values.groupBy(*bits).agg(F.count(F.lit(1)).alias("n")).select(cids.alias("cids"), "n")


def column_ids(spark: SparkSession, refs: list[ColumnRef]) -> DataFrame:
    """(cid, table_name, column_name): one row per column, so it is broadcast."""
    return spark.createDataFrame(
        [(cid, r.table, r.name) for cid, r in enumerate(refs)], "cid int, table_name string, column_name string"
    )


def pairwise_overlap(
    spark: SparkSession, tables: dict[str, DataFrame], refs: list[ColumnRef], target_ids: list[int] | None = None
) -> DataFrame:
    """Overlap of every pair of columns of different tables; targets may be limited to some of ``refs``.

    Pairs are formed from the counts by set of columns, which are few, and not from the values.
    Pairs sharing no value are absent.
    """
    sources = value_columns(tables, refs).select("cids", "n", F.explode("cids").alias("s_cid"))
    src_distinct = sources.groupBy("s_cid").agg(F.sum("n").alias("source_distinct"))
    pairs = sources.select("s_cid", "n", F.explode("cids").alias("t_cid"))
    if target_ids is not None:
        pairs = pairs.where(F.col("t_cid").isin(target_ids))
    pairs = pairs.groupBy("s_cid", "t_cid").agg(F.sum("n").alias("overlap_count"))
    ids = F.broadcast(column_ids(spark, refs))
    src_names = ids.select(F.col("cid").alias("s_cid"), F.col("table_name").alias("source_table"),
                           F.col("column_name").alias("source_column"))
    tgt_names = ids.select(F.col("cid").alias("t_cid"), F.col("table_name").alias("target_table"),
                           F.col("column_name").alias("target_column"))
    return (
        pairs.join(src_distinct, "s_cid")
        .join(src_names, "s_cid")
        .join(tgt_names, "t_cid")
        .where("source_table <> target_table")
        .select(
            "source_table",
            "source_column",
            "target_table",
            "target_column",
            "source_distinct",
            "overlap_count",
            percentage(F.col("overlap_count"), F.col("source_distinct")).alias("overlap_percentage"),
        )
    )


def overlap_matrix(tables: dict[str, DataFrame]) -> DataFrame:
    """Shared distinct values of every ordered pair of integer columns in different tables."""
    refs = integer_columns(tables)
    pairs = pairwise_overlap(next(iter(tables.values())).sparkSession, tables, refs)
    return pairs.select(
        F.concat_ws(".", "source_table", "source_column").alias("source_column_id"),
        F.concat_ws(".", "target_table", "target_column").alias("target_column_id"),
        "source_distinct",
        "overlap_count",
        "overlap_percentage",
    )


def relationship_id(source_table: Column, source_column: Column, target_table: Column, target_column: Column) -> Column:
    """First 16 hex digits of SHA-256 of 'source_table.source_column:target_table.target_column'.

    Null when any part is null.
    """
    text = F.concat(source_table, F.lit("."), source_column, F.lit(":"), target_table, F.lit("."), target_column)
    return F.substring(F.sha2(text, 256), 1, 16)


def discover_relationships(spark: SparkSession, tables: dict[str, DataFrame], constraints: DataFrame) -> DataFrame:
    """Integer columns whose values lie in an integer key candidate of another table.

    Sources are all integer columns; targets are integer primary-key candidates
    (declared or structural). One row per pair with overlap > 0, with is_declared
    (a FOREIGN KEY row names exactly this source and target) and relationship_id.
    No threshold and no ranking: containment is evidence, not proof.
    """
    refs = integer_columns(tables)
    cands = (
        pk_candidates(spark, tables, constraints)
        .select("table_name", "column_name")
        .collect()
    )
    cand_set = {(r["table_name"], r["column_name"]) for r in cands}
    target_ids = [cid for cid, r in enumerate(refs) if (r.table, r.name) in cand_set]
    if not target_ids:
        return spark.createDataFrame(
            [],
            "source_table string, source_column string, target_table string, target_column string, "
            "source_distinct bigint, overlap_count bigint, overlap_percentage double, is_declared boolean, "
            "relationship_id string",
        )
    pairs = pairwise_overlap(spark, tables, refs, target_ids)
    fks = (
        constraints.where(F.col("constraint_type") == FK)
        .select(
            F.col("table_name").alias("source_table"),
            F.col("column_name").alias("source_column"),
            F.col("ref_table_name").alias("target_table"),
            F.col("ref_column_name").alias("target_column"),
        )
        .distinct()
        .withColumn("is_declared", F.lit(True))
    )
    keys = ["source_table", "source_column", "target_table", "target_column"]
    return pairs.join(fks, keys, "left").select(
        *keys,
        "source_distinct",
        "overlap_count",
        "overlap_percentage",
        F.coalesce(F.col("is_declared"), F.lit(False)).alias("is_declared"),
        relationship_id(*[F.col(k) for k in keys]).alias("relationship_id"),
    )


def declared_fk_check(spark: SparkSession, tables: dict[str, DataFrame], constraints: DataFrame) -> DataFrame:
    """Check each declared FOREIGN KEY row against the data.

    For each source column a frequency table (value, rows) is left-joined to the
    target's distinct values, so orphan rows are summed from frequencies: a source
    value held by millions of rows is one row in the join. Columns: constraint_name,
    source/target table and column, constraint_enforced, source_rows, null_rows,
    source_distinct, overlap_count, orphan_values, orphan_rows, overlap_percentage, holds.
    """
    fk_rows = (
        constraints.where((F.col("constraint_type") == FK) & F.col("table_name").isin(list(tables)))
        .select(
            "constraint_name",
            "table_name",
            "column_name",
            "ref_table_name",
            "ref_column_name",
            "is_enforced",
        )
        .collect()
    )
    schema = (
        "constraint_name string, source_table string, source_column string, target_table string, "
        "target_column string, constraint_enforced boolean, source_rows bigint, null_rows bigint, "
        "source_distinct bigint, overlap_count bigint, orphan_values bigint, orphan_rows bigint, "
        "overlap_percentage double, holds boolean"
    )
    branches = []
    for fk in fk_rows:
        src_df = tables[fk["table_name"]]
        if fk["column_name"] not in src_df.columns:
            continue
        sref = column_refs(fk["table_name"], src_df, [fk["column_name"]])[0]
        v = canonical_value(F.col(f"`{sref.name}`"), sref.dtype)
        freq = (
            src_df.select(v.alias("v"))
            .groupBy("v")
            .agg(F.count(F.lit(1)).alias("f"))
        )
        tgt_df = tables.get(fk["ref_table_name"])
        if tgt_df is not None and fk["ref_column_name"] in tgt_df.columns:
            tref = column_refs(fk["ref_table_name"], tgt_df, [fk["ref_column_name"]])[0]
            if family(tref.dtype) == family(sref.dtype):
                tgt = distinct_values(tgt_df, tref).withColumn("hit", F.lit(True))
            else:
                tgt = None
        else:
            tgt = None
        if tgt is None:
            joined = freq.withColumn("hit", F.lit(False))
        else:
            joined = freq.join(tgt, "v", "left")
        hit = F.coalesce(F.col("hit"), F.lit(False))
        nn = F.col("v").isNotNull()
        agg = joined.agg(
            F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("source_rows"),
            F.coalesce(F.sum(F.when(~nn, F.col("f"))), F.lit(0)).cast("bigint").alias("null_rows"),
            F.count(F.when(nn, 1)).cast("bigint").alias("source_distinct"),
            F.count(F.when(nn & hit, 1)).cast("bigint").alias("overlap_count"),
            F.coalesce(F.sum(F.when(nn & ~hit, F.col("f"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        )
        branches.append(
            agg.select(
                F.lit(fk["constraint_name"]).alias("constraint_name"),
                F.lit(fk["table_name"]).alias("source_table"),
                F.lit(fk["column_name"]).alias("source_column"),
                F.lit(fk["ref_table_name"]).alias("target_table"),
                F.lit(fk["ref_column_name"]).alias("target_column"),
                F.lit(fk["is_enforced"]).cast("boolean").alias("constraint_enforced"),
                "source_rows",
                "null_rows",
                "source_distinct",
                "overlap_count",
                (F.col("source_distinct") - F.col("overlap_count")).cast("bigint").alias("orphan_values"),
                "orphan_rows",
                percentage(F.col("overlap_count"), F.col("source_distinct")).alias("overlap_percentage"),
                (F.col("orphan_rows") == 0).alias("holds"),
            )
        )
    if not branches:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), branches)


def orphan_rows(
    tables: dict[str, DataFrame], references: list[tuple[str, str, str, str, str]]
) -> DataFrame:
    """Rows whose non-null reference value is absent from the referenced column.

    ``references`` holds (source_table, source_column, row_id_column, target_table,
    target_column). Each source is anti-joined with the target's distinct values;
    AQE broadcasts the distinct side when its measured size is small and splits a
    skewed source value across tasks otherwise. Exact duplicate rows repeat. ``value`` is
    the reference as bigint, or as text if any of the checked columns is no integer.
    """
    kinds = {family(tables[r[0]].schema[r[1]].dataType) for r in references}
    value_type = "bigint" if kinds == {"integer"} else "string"
    branches = []
    for s_table, s_col, id_col, t_table, t_col in references:
        sdf, tdf = tables[s_table], tables[t_table]
        sref = column_refs(s_table, sdf, [s_col])[0]
        tref = column_refs(t_table, tdf, [t_col])[0]
        v = canonical_value(F.col(f"`{s_col}`"), sref.dtype)
        value = F.col(f"`{s_col}`").cast(value_type).alias("value")
        rows = sdf.select(F.col(f"`{id_col}`").alias("row_id"), value, v.alias("v")).where(F.col("v").isNotNull())
        missing = rows.join(distinct_values(tdf, tref), "v", "left_anti")
        branches.append(
            missing.select(
                F.lit(s_table).alias("source_table"),
                F.lit(s_col).alias("source_column"),
                F.col("row_id").cast("bigint").alias("row_id"),
                "value",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), branches)


def fk_candidates(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    constraints: DataFrame,
    source_table: str,
    source_column: str,
    target_tables,
    pk_candidates_only: bool = True,
    limit: int = 100,
    include_overlap: bool = False,
    source_schema: str = "",
    target_schema: str = "",
    name_pattern: str | None = None,
) -> DataFrame:
    """Candidate target columns of one source column, with structural facts and overlap.

    Targets are the given tables (never the source table itself), or those of them whose
    names match the LIKE pattern ``name_pattern``. With
    ``pk_candidates_only`` the candidates are each table's key candidates, ordered by
    table name, declared PK, UNIQUE, structural, column position; otherwise every
    column, ordered by table name and position. The first ``limit`` are kept (0 keeps
    all); total_found counts before the cut. Overlap, when asked, is measured after
    the cut, for kept candidates only, in one join.
    """
    src_df = tables[source_table]
    if source_column not in src_df.columns:
        raise ColumnNotFoundError(source_table, [source_column])
    sref = column_refs(source_table, src_df, [source_column])[0]
    targets = {t: tables[t] for t in sorted(target_tables) if t != source_table and t in tables and like(t, name_pattern or "%")}
    if not targets:
        raise ValueError("no target tables to search")
    if pk_candidates_only:
        cands = pk_candidates(spark, targets, constraints).select(
            F.col("table_name").alias("target_table"),
            F.col("column_name").alias("target_column"),
            F.col("data_type").alias("target_data_type"),
            "ordinal_position",
            (F.col("constraint_type") == PK).alias("target_is_primary_key"),
            F.coalesce(F.col("constraint_type").isin(PK, UNIQUE), F.lit(False)).alias("target_is_unique"),
            F.coalesce(F.col("constraint_type") == UNIQUE, F.lit(False)).alias("target_is_nullable"),
            F.col("candidate_rank").alias("_within"),
        )
        cands = cands.withColumn("target_is_primary_key", F.coalesce("target_is_primary_key", F.lit(False)))
    else:
        inv = schema_inventory(spark, targets)
        declared = (
            constraints.where(F.col("constraint_type").isin(PK, UNIQUE))
            .groupBy("table_name", "column_name")
            .agg(
                F.bool_or(F.col("constraint_type") == PK).alias("target_is_primary_key"),
                F.lit(True).alias("target_is_unique"),
            )
        )
        cands = inv.join(declared, ["table_name", "column_name"], "left").select(
            F.col("table_name").alias("target_table"),
            F.col("column_name").alias("target_column"),
            F.col("data_type").alias("target_data_type"),
            "ordinal_position",
            F.coalesce("target_is_primary_key", F.lit(False)).alias("target_is_primary_key"),
            F.coalesce("target_is_unique", F.lit(False)).alias("target_is_unique"),
            F.col("is_nullable").alias("target_is_nullable"),
            F.col("ordinal_position").alias("_within"),
        )
    # The candidate list is bounded by the target tables' column count (schema metadata),
    # so it is numbered on the driver instead of in a window without a partition.
    rows = sorted(cands.collect(), key=lambda r: (r["target_table"], r["_within"]))
    total = len(rows)
    kept = rows[:limit] if limit and limit > 0 else rows
    ranked = spark.createDataFrame(
        [(*[r[c] for c in cands.columns], i + 1, total) for i, r in enumerate(kept)],
        T.StructType(
            cands.schema.fields
            + [T.StructField("candidate_order", T.IntegerType()), T.StructField("total_found", T.LongType())]
        ),
    )
    named = f"pattern: {name_pattern}, " if name_pattern else ""
    scope = f"schema: {target_schema}, {named}pk_candidates_only: {'true' if pk_candidates_only else 'false'}"
    out = ranked.select(
        F.lit(source_schema).alias("source_schema"),
        F.lit(source_table).alias("source_table"),
        F.lit(source_column).alias("source_column"),
        F.lit(type_text(sref.dtype)).alias("source_data_type"),
        F.lit(target_schema).alias("target_schema"),
        "target_table",
        "target_column",
        "target_data_type",
        "target_is_primary_key",
        "target_is_unique",
        "target_is_nullable",
        "candidate_order",
        "total_found",
        ((F.col("total_found") > F.lit(limit)) & F.lit(bool(limit and limit > 0))).alias("was_limited"),
        F.lit(scope).alias("search_scope"),
    )
    if not include_overlap:
        return out
    kept = out.select("candidate_order", "target_table", "target_column").collect()
    target_list = []
    for r in kept:
        tdf = targets[r["target_table"]]
        target_list.append((r["candidate_order"], tdf, column_refs(r["target_table"], tdf, [r["target_column"]])[0]))
    source_distinct, hits = overlap_counts(src_df, sref, target_list)
    comparable = [cid for cid, _, ref in target_list if family(ref.dtype) == family(sref.dtype) and family(ref.dtype) != "other"]
    with_hits = out.join(hits.withColumnRenamed("cid", "candidate_order"), "candidate_order", "left")
    is_cmp = F.col("candidate_order").isin(comparable) if comparable else F.lit(False)
    overlap = F.when(is_cmp & F.lit(source_distinct > 0), F.coalesce(F.col("overlap_count"), F.lit(0)))
    src_d = F.when(F.lit(source_distinct > 0) & is_cmp, F.lit(source_distinct))
    return with_hits.select(
        *[c for c in out.columns if c not in ("total_found", "was_limited", "search_scope")],
        F.lit(source_distinct).cast("bigint").alias("source_distinct"),
        overlap.cast("bigint").alias("overlap_count"),
        percentage(overlap, src_d).alias("overlap_percentage"),
        "total_found",
        "was_limited",
        "search_scope",
    )
