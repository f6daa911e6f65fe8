"""Primary-key discovery: declared keys from metadata, structural keys from the data.

Declared candidates come from a ``key_constraints`` frame (catalog_name, schema_name,
table_name, column_name, constraint_type, constraint_name, key_ordinal, is_enforced,
ref_* columns) joined to the tables' schemas; no row data is read for them.

Structural candidates are undeclared columns whose data would make them a key: at
least one row, no null, no value twice. Checking that costs a shuffle of the
column's distinct values, so columns are pruned first with facts from one cheap
aggregate per table (one row per task, no shuffle of base rows): a column with a
null is out, and an integral column whose value range is smaller than its row count
must repeat a value (pigeonhole), so it is out without a group-by. Every remaining
column gets an exact ``groupBy(c).count()`` check; all checks run as one Spark job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.types import (
    KEY_TYPES,
    is_integral,
    is_scalar_key_type,
    matches_key_types,
    type_text,
)
from tablescope.operators.profile import ColumnRef, column_refs, distinct_counts, distinct_values, frequency_tables, sketch_value

PK = "PRIMARY KEY"
UNIQUE = "UNIQUE"
FK = "FOREIGN KEY"

INVENTORY_SCHEMA = (
    "table_name string, column_name string, ordinal_position int, data_type string, is_nullable boolean"
)


def schema_inventory(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per top-level column of each table, from the read schemas (no row data)."""
    rows = [
        (t, f.name, i + 1, type_text(f.dataType), bool(f.nullable))
        for t, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def constraints_of(key_constraints: DataFrame, catalog: str | None, schema: str | None) -> DataFrame:
    """Constraint rows of one catalog and schema (exact names)."""
    out = key_constraints
    if catalog is not None:
        out = out.where(F.col("catalog_name") == catalog)
    if schema is not None:
        out = out.where(F.col("schema_name") == schema)
    return out


def _key_type_flag(col: str, key_types) -> F.Column:
    types = [t.lower() for t in (KEY_TYPES if key_types is None else key_types)]
    return F.lower(F.col(col)).isin(types) if types else F.lit(False)


def declared_key_candidates(constraints: DataFrame, inventory: DataFrame, key_types=KEY_TYPES) -> DataFrame:
    """Declared PRIMARY KEY and UNIQUE columns as key candidates, one row per (table, column).

    A column declared both ways appears once, as PRIMARY KEY. PK rows are unique and
    non-null by declaration; UNIQUE rows are unique and may hold nulls. A constraint
    naming a column the table lacks is dropped. ``key_column_count`` is the number of
    columns of the declaring constraint.
    """
    kc = constraints.where(F.col("constraint_type").isin(PK, UNIQUE))
    sizes = kc.groupBy("table_name", "constraint_name").agg(F.count(F.lit(1)).cast("int").alias("key_column_count"))
    joined = kc.join(sizes, ["table_name", "constraint_name"]).join(
        inventory, ["table_name", "column_name"], "inner"
    )
    prefer_pk = Window.partitionBy("table_name", "column_name").orderBy(
        F.when(F.col("constraint_type") == PK, 0).otherwise(1), F.col("constraint_name"), F.col("key_ordinal")
    )
    picked = joined.withColumn("_pick", F.row_number().over(prefer_pk)).where(F.col("_pick") == 1)
    return picked.select(
        "table_name",
        "column_name",
        "ordinal_position",
        "data_type",
        "constraint_type",
        "constraint_name",
        F.lit(True).alias("is_unique"),
        (F.col("constraint_type") == PK).alias("is_non_null"),
        _key_type_flag("data_type", key_types).alias("is_pk_type"),
        F.col("is_enforced").alias("constraint_enforced"),
        "key_column_count",
    )


def _declared_names(constraints: DataFrame, tables) -> set[tuple[str, str]]:
    """(table, column) pairs named by PK or UNIQUE rows of the given tables.

    Bounded by the columns of those tables (schema metadata), so it is fetched once.
    """
    rows = (
        constraints.where(F.col("constraint_type").isin(PK, UNIQUE) & F.col("table_name").isin(list(tables)))
        .select("table_name", "column_name")
        .distinct()
        .collect()
    )
    return {(r["table_name"], r["column_name"]) for r in rows}


def column_facts(
    tables: dict[str, DataFrame], refs: list[ColumnRef], sketch: bool = False
) -> dict[tuple[str, str], dict]:
    """Row count, non-null count and integral range of each column: one aggregate per table.

    Each aggregate is partial per task, so no base row is shuffled; the result is one
    small row per table, fetched to decide which columns need an exact check. The
    tables' aggregates run as concurrent jobs.
    """
    by_table: dict[str, list[ColumnRef]] = {}
    for r in refs:
        by_table.setdefault(r.table, []).append(r)

    def one_table(item):
        table, trefs = item
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, r in enumerate(trefs):
            c = F.col(f"`{r.name}`")
            aggs.append(F.count(c).alias(f"n{i}"))
            if is_integral(r.dtype):
                aggs += [F.min(c).cast("bigint").alias(f"lo{i}"), F.max(c).cast("bigint").alias(f"hi{i}")]
            elif sketch:
                aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_value(c, r.dtype), 12)).alias(f"est{i}"))
        return table, trefs, tables[table].agg(*aggs).collect()[0]

    facts: dict[tuple[str, str], dict] = {}
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(by_table)))) as pool:
        results = list(pool.map(one_table, by_table.items()))
    for table, trefs, row in results:
        for i, r in enumerate(trefs):
            facts[(table, r.name)] = {
                "rows": row["_rows"],
                "non_null": row[f"n{i}"],
                "lo": row[f"lo{i}"] if is_integral(r.dtype) else None,
                "hi": row[f"hi{i}"] if is_integral(r.dtype) else None,
                "estimate": row[f"est{i}"] if (sketch and not is_integral(r.dtype)) else None,
            }
    return facts


def exact_uniqueness(tables: dict[str, DataFrame], refs: list[ColumnRef]) -> DataFrame:
    """Distinct non-null count, largest frequency and repeated values of each column, one job.

    Columns: table_name, column_name, distinct_count, max_frequency, repeated_values.
    Columns of one type share one frequency table (see ``profile.frequency_tables``).
    """
    return distinct_counts(tables, refs)


SLICES = 64


def without_early_repeats(tables: dict[str, DataFrame], refs: list[ColumnRef]) -> list[ColumnRef]:
    """The columns in which no value repeats among those of one hash slice.

    Most columns that are no keys repeat many values, so a sixty-fourth of the values gives them
    away; only the others need a count of all values.
    """
    slices = frequency_tables(tables, refs, slices=SLICES)
    repeats = distinct_counts(tables, refs, slices).where("max_frequency > 1").select("table_name", "column_name")
    found = {tuple(r) for r in repeats.collect()}  # at most a row for each column
    return [r for r in refs if (r.table, r.name) not in found]


def structural_key_candidates(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    constraints: DataFrame,
    key_types=KEY_TYPES,
    prune: bool | str = True,
) -> DataFrame:
    """Undeclared columns observed to be keys: rows exist, no null, no value twice.

    ``key_types`` filters on the lower-case type text; an empty list tries every
    scalar type (boolean, numeric, date, timestamp, string, binary). Nullability is
    judged from the data, not from the schema. Columns: table_name, column_name,
    ordinal_position, data_type, is_pk_type, non_null_rows.

    ``prune`` drops columns that cannot be keys before the exact check: True applies
    the exact pigeonhole test to integral columns; ``"hll"`` also skips a non-integral
    column whose sketch-estimated distinct count is below 0.7 x its rows (about 19
    standard errors at 2^12 buckets, so a true key is not lost in practice); False
    checks every column exactly.
    """
    declared = _declared_names(constraints, tables)
    refs = [
        r
        for t, df in tables.items()
        for r in column_refs(t, df)
        if (t, r.name) not in declared and is_scalar_key_type(r.dtype) and matches_key_types(r.dtype, key_types)
    ]
    schema = (
        "table_name string, column_name string, ordinal_position int, data_type string, "
        "is_pk_type boolean, non_null_rows bigint"
    )
    if not refs:
        return spark.createDataFrame([], schema)
    facts = column_facts(tables, refs, sketch=(prune == "hll"))
    survivors = []
    for r in refs:
        f = facts[(r.table, r.name)]
        if f["rows"] == 0 or f["non_null"] != f["rows"]:
            continue
        if prune and f["lo"] is not None and (f["hi"] - f["lo"] + 1) < f["non_null"]:
            continue
        if prune == "hll" and f["estimate"] is not None and f["estimate"] < 0.7 * f["non_null"]:
            continue
        survivors.append(r)
    if survivors:
        survivors = without_early_repeats(tables, survivors)
    if not survivors:
        return spark.createDataFrame([], schema)
    meta = spark.createDataFrame(
        [
            (r.table, r.name, r.ordinal, type_text(r.dtype), type_text(r.dtype) in KEY_TYPES, facts[(r.table, r.name)]["rows"])
            for r in survivors
        ],
        schema,
    )
    checked = distinct_values(tables, survivors).withColumnRenamed("distinct_count", "non_null_rows")  # no value twice
    return meta.join(checked, ["table_name", "column_name", "non_null_rows"], "left_semi")


CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_constraint_backed", T.BooleanType()),
        T.StructField("constraint_type", T.StringType()),
        T.StructField("is_unique", T.BooleanType()),
        T.StructField("is_non_null", T.BooleanType()),
        T.StructField("is_pk_type", T.BooleanType()),
        T.StructField("constraint_enforced", T.BooleanType()),
        T.StructField("key_column_count", T.IntegerType()),
    ]
)


def pk_candidates(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    constraints: DataFrame,
    key_types=KEY_TYPES,
    prune: bool = True,
) -> DataFrame:
    """Primary-key candidates of every table: declared PK, declared UNIQUE, then structural.

    ``candidate_rank`` is 1-based within a table in that order, each group by column
    position. A declared key is listed even when the data break it.
    """
    inventory = schema_inventory(spark, tables)
    declared = declared_key_candidates(constraints, inventory, key_types).select(
        "table_name",
        "column_name",
        "ordinal_position",
        "data_type",
        F.lit(True).alias("is_constraint_backed"),
        "constraint_type",
        "is_unique",
        "is_non_null",
        "is_pk_type",
        "constraint_enforced",
        "key_column_count",
    )
    structural = structural_key_candidates(spark, tables, constraints, key_types, prune).select(
        "table_name",
        "column_name",
        "ordinal_position",
        "data_type",
        F.lit(False).alias("is_constraint_backed"),
        F.lit(None).cast("string").alias("constraint_type"),
        F.lit(True).alias("is_unique"),
        F.lit(True).alias("is_non_null"),
        "is_pk_type",
        F.lit(None).cast("boolean").alias("constraint_enforced"),
        F.lit(1).alias("key_column_count"),
    )
    both = declared.unionByName(structural)
    group = F.when(F.col("constraint_type") == PK, 0).when(F.col("constraint_type") == UNIQUE, 1).otherwise(2)
    w = Window.partitionBy("table_name").orderBy(group, F.col("ordinal_position"), F.col("column_name"))
    return both.withColumn("candidate_rank", F.row_number().over(w).cast("int"))


def declared_key_check(
    spark: SparkSession, tables: dict[str, DataFrame], constraints: DataFrame
) -> DataFrame:
    """Check each declared PK and UNIQUE column against its data.

    One row per constraint row: total_rows, null_count, repeated_values (distinct
    non-null values occurring more than once), excess_rows (non-null rows beyond the
    distinct values) and holds (no repeats, and for PRIMARY KEY no nulls). Values
    compare exactly in their own type.
    """
    kc_rows = (
        constraints.where(F.col("constraint_type").isin(PK, UNIQUE) & F.col("table_name").isin(list(tables)))
        .select("table_name", "column_name")
        .distinct()
        .collect()
    )
    refs = []
    for r in kc_rows:
        df = tables[r["table_name"]]
        if r["column_name"] in df.columns:
            refs.extend(column_refs(r["table_name"], df, [r["column_name"]]))
    schema = (
        "table_name string, column_name string, constraint_type string, constraint_enforced boolean, "
        "total_rows bigint, null_count bigint, repeated_values bigint, excess_rows bigint, holds boolean"
    )
    if not refs:
        return spark.createDataFrame([], schema)
    counts = []
    for table in sorted({r.table for r in refs}):
        trefs = [r for r in refs if r.table == table]
        aggs = [F.count(F.lit(1)).alias("total_rows")] + [
            F.count(F.col(f"`{r.name}`")).alias(f"n{i}") for i, r in enumerate(trefs)
        ]
        one = tables[table].agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(r.name).alias("column_name"),
                    F.col("total_rows").cast("bigint").alias("total_rows"),
                    (F.col("total_rows") - F.col(f"n{i}")).cast("bigint").alias("null_count"),
                )
                for i, r in enumerate(trefs)
            ]
        )
        counts.append(one.select(F.explode(rows).alias("c")).select("c.*"))
    facts = reduce(lambda a, b: a.unionByName(b), counts).join(
        exact_uniqueness(tables, refs), ["table_name", "column_name"]
    )
    kc = constraints.where(F.col("constraint_type").isin(PK, UNIQUE)).select(
        "table_name", "column_name", "constraint_type", F.col("is_enforced").alias("constraint_enforced")
    )
    out = kc.join(facts, ["table_name", "column_name"])
    excess = F.col("total_rows") - F.col("null_count") - F.col("distinct_count")
    holds = (F.col("repeated_values") == 0) & (
        (F.col("constraint_type") != PK) | (F.col("null_count") == 0)
    )
    return out.select(
        "table_name",
        "column_name",
        "constraint_type",
        "constraint_enforced",
        "total_rows",
        "null_count",
        "repeated_values",
        excess.cast("bigint").alias("excess_rows"),
        holds.alias("holds"),
    )
