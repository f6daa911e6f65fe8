"""Table inventory over a catalog export or over opened tables.

A catalog export is three frames: ``catalog_tables`` (table_uid, catalog_name,
schema_name, table_name, table_type 'BASE TABLE' | 'VIEW', row_count, last_modified,
...), ``catalog_columns`` (column_uid, table_uid, column_name, ordinal_position,
data_type, is_nullable, ...) and ``key_constraints``. Listings are relational work
over them: filters are pushed to the scan, a page is a top-n (TakeOrderedAndProject,
never a full sort for one page), and names compare exactly (binary order, case and
blanks matter).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.functions.types import CATALOG_KEY_TYPES, type_text
from tablescope.operators.keys import FK, PK, UNIQUE
from tablescope.operators.numbering import with_positions

# System schemas left out of schema summaries (exact names).
SYSTEM_SCHEMAS = ("sys", "INFORMATION_SCHEMA", "guest")
# Table type texts of a catalog export.
BASE_TABLE = "BASE TABLE"
VIEW = "VIEW"
# Page size bounds, sort keys and object types a listing accepts.
LIST_LIMIT_MIN = 1
LIST_LIMIT_MAX = 1000
SORT_KEYS = ("name", "row_count", "last_modified")
OBJECT_TYPES = ("table", "view", "both")
TABLE_KEYS = ["catalog_name", "schema_name", "table_name"]


def short_type(c: Column) -> Column:
    """'table' for 'BASE TABLE', 'view' for 'VIEW', else the stored text."""
    return F.when(c == BASE_TABLE, "table").when(c == VIEW, "view").otherwise(c)


def check_page(limit: int, offset: int) -> None:
    if not (LIST_LIMIT_MIN <= limit <= LIST_LIMIT_MAX):
        raise ValueError(f"limit must be between {LIST_LIMIT_MIN} and {LIST_LIMIT_MAX}, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")


def primary_key_tables(key_constraints: DataFrame) -> DataFrame:
    """(catalog, schema, table) of tables with a declared PRIMARY KEY row, each once."""
    return key_constraints.where(F.col("constraint_type") == PK).select(*TABLE_KEYS).distinct()


def with_pk_flag(tables: DataFrame, key_constraints: DataFrame) -> DataFrame:
    flagged = primary_key_tables(key_constraints).withColumn("has_primary_key", F.lit(True))
    return tables.join(flagged, TABLE_KEYS, "left").withColumn(
        "has_primary_key", F.coalesce(F.col("has_primary_key"), F.lit(False))
    )


def list_schemas(catalog_tables: DataFrame, system_schemas=SYSTEM_SCHEMAS) -> DataFrame:
    """Base tables and views per (catalog, schema), system schemas dropped, largest first."""
    agg = (
        catalog_tables.where(~F.col("schema_name").isin(list(system_schemas)))
        .groupBy("catalog_name", "schema_name")
        .agg(
            F.count_if(F.col("table_type") == BASE_TABLE).cast("bigint").alias("table_count"),
            F.count_if(F.col("table_type") == VIEW).cast("bigint").alias("view_count"),
        )
    )
    numbered = with_positions(agg, [F.desc("table_count"), F.asc("catalog_name"), F.asc("schema_name")])
    return numbered.select(
        "catalog_name", "schema_name", "table_count", "view_count", F.col("position").cast("int").alias("position")
    )


def filter_tables(
    catalog_tables: DataFrame,
    schema: str | None = None,
    name_pattern: str | None = None,
    min_row_count: int | None = None,
    object_type: str = "table",
    catalog: str | None = None,
) -> DataFrame:
    """Tables passing the listing filters (exact schema, LIKE on name, type, minimum rows)."""
    if object_type not in OBJECT_TYPES:
        raise ValueError(f"object_type must be one of {OBJECT_TYPES}, got {object_type!r}")
    out = catalog_tables
    if catalog is not None:
        out = out.where(F.col("catalog_name") == catalog)
    if schema is not None:
        out = out.where(F.col("schema_name") == schema)
    if name_pattern is not None:
        out = out.where(F.col("table_name").like(name_pattern))
    if object_type == "table":
        out = out.where(F.col("table_type") == BASE_TABLE)
    elif object_type == "view":
        out = out.where(F.col("table_type") == VIEW)
    else:
        out = out.where(F.col("table_type").isin(BASE_TABLE, VIEW))
    if min_row_count is not None:
        out = out.where(F.coalesce(F.col("row_count"), F.lit(0)) >= min_row_count)
    return out


def listing_order(sort_by: str, sort_order: str) -> list[Column]:
    if sort_by not in SORT_KEYS:
        raise ValueError(f"sort_by must be one of {SORT_KEYS}, got {sort_by!r}")
    if sort_order not in ("asc", "desc"):
        raise ValueError(f"sort_order must be 'asc' or 'desc', got {sort_order!r}")
    desc = sort_order == "desc"
    ties = [F.asc("catalog_name"), F.asc("schema_name"), F.asc("table_name")]
    if sort_by == "name":
        return [F.desc("table_name") if desc else F.asc("table_name"), F.asc("catalog_name"), F.asc("schema_name")]
    if sort_by == "row_count":
        rc = F.coalesce(F.col("row_count"), F.lit(0))
        return [rc.desc() if desc else rc.asc()] + ties
    lm = F.col("last_modified")
    return [lm.desc_nulls_last() if desc else lm.asc_nulls_last()] + ties


def page(rows: DataFrame, order: list[Column], limit: int, offset: int) -> DataFrame:
    """One page of ``rows`` in ``order`` with a 1-based ``position``.

    ``orderBy().offset().limit()`` is a top-(offset + limit) per task; the numbering
    window then runs over at most ``limit`` rows.
    """
    check_page(limit, offset)
    top = rows.orderBy(*order).offset(offset).limit(limit) if offset else rows.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.withColumn("position", (F.row_number().over(w) + F.lit(offset)).cast("int"))


def list_tables(
    catalog_tables: DataFrame,
    key_constraints: DataFrame,
    schema: str | None = None,
    name_pattern: str | None = None,
    min_row_count: int | None = None,
    object_type: str = "table",
    sort_by: str = "name",
    sort_order: str = "asc",
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """One page of the table listing with position, type, row count, PK flag, last change."""
    check_page(limit, offset)
    order = listing_order(sort_by, sort_order)
    rows = filter_tables(catalog_tables, schema, name_pattern, min_row_count, object_type)
    listed = page(rows, order, limit, offset)
    return with_pk_flag(listed, key_constraints).select(
        "position",
        "catalog_name",
        "schema_name",
        "table_name",
        short_type(F.col("table_type")).alias("table_type"),
        "row_count",
        "has_primary_key",
        "last_modified",
    )


def list_schemas_tables(catalog_tables: DataFrame, key_constraints: DataFrame, schemas=()) -> DataFrame:
    """Every table and view of the named schemas (of all without names), numbered by row count, largest first."""
    rows = filter_tables(catalog_tables, object_type="both")
    if schemas:
        rows = rows.where(F.col("schema_name").isin(sorted(set(schemas))))
    numbered = with_positions(rows, [*listing_order("row_count", "desc"), F.asc("table_uid")])
    return with_pk_flag(numbered, key_constraints).select(
        "table_uid",
        F.col("position").cast("int").alias("position"),
        *TABLE_KEYS,
        short_type(F.col("table_type")).alias("table_type"),
        "row_count",
        "has_primary_key",
    )


def list_tables_page(
    catalog_tables: DataFrame,
    schema: str | None = None,
    name_pattern: str | None = None,
    min_row_count: int | None = None,
    object_type: str = "table",
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """One row of paging facts: total_count, page_offset, page_limit, returned, has_more."""
    check_page(limit, offset)
    rows = filter_tables(catalog_tables, schema, name_pattern, min_row_count, object_type)
    total = F.col("total_count")
    returned = F.greatest(F.lit(0), F.least(F.lit(limit), total - F.lit(offset)))
    return (
        rows.agg(F.count(F.lit(1)).cast("bigint").alias("total_count"))
        .withColumn("returned", returned.cast("bigint"))
        .select(
            "total_count",
            F.lit(offset).cast("int").alias("page_offset"),
            F.lit(limit).cast("int").alias("page_limit"),
            "returned",
            (F.lit(offset) + F.col("returned") < total).alias("has_more"),
        )
    )


def column_key_flags(key_constraints: DataFrame) -> DataFrame:
    """Per (catalog, schema, table, column): is_primary_key, is_foreign_key, is_unique_constraint."""
    return key_constraints.groupBy(*TABLE_KEYS, "column_name").agg(
        F.bool_or(F.col("constraint_type") == PK).alias("is_primary_key"),
        F.bool_or(F.col("constraint_type") == FK).alias("is_foreign_key"),
        F.bool_or(F.col("constraint_type") == UNIQUE).alias("is_unique_constraint"),
    )


def column_inventory(catalog_tables: DataFrame, catalog_columns: DataFrame, key_constraints: DataFrame) -> DataFrame:
    """One row per catalog column with its table, position, type and declared key flags."""
    cols = catalog_columns.join(
        catalog_tables.select("table_uid", *TABLE_KEYS, "table_type"), "table_uid", "inner"
    )
    out = cols.join(column_key_flags(key_constraints), TABLE_KEYS + ["column_name"], "left")
    return out.select(
        "column_uid",
        *TABLE_KEYS,
        "table_type",
        "column_name",
        "ordinal_position",
        "data_type",
        "is_nullable",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("is_primary_key", "is_foreign_key", "is_unique_constraint")],
    )


def list_tables_detailed(
    catalog_tables: DataFrame,
    catalog_columns: DataFrame,
    key_constraints: DataFrame,
    schema: str,
    object_type: str = "both",
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """A page of tables of one schema, each row carrying its ordered columns.

    Columns are gathered only for the tables on the page (a semi-join first), and each
    list is bounded by its table's column count.
    """
    rows = filter_tables(catalog_tables, schema=schema, object_type=object_type)
    listed = page(rows, [F.asc("table_name"), F.asc("catalog_name")], limit, offset)
    on_page = catalog_columns.join(listed.select("table_uid", *TABLE_KEYS), "table_uid", "inner")
    pk = (
        key_constraints.where(F.col("constraint_type") == PK)
        .select(*TABLE_KEYS, "column_name")
        .distinct()
        .withColumn("is_primary_key", F.lit(True))
    )
    flagged = on_page.join(pk, TABLE_KEYS + ["column_name"], "left")
    lists = flagged.groupBy("table_uid").agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "ordinal_position",
                        "column_uid",
                        "column_name",
                        "data_type",
                        "is_nullable",
                        F.coalesce(F.col("is_primary_key"), F.lit(False)).alias("is_primary_key"),
                    )
                )
            ),
            lambda x: F.struct(
                x["ordinal_position"].alias("ordinal_position"),
                x["column_name"].alias("column_name"),
                x["data_type"].alias("data_type"),
                x["is_nullable"].alias("is_nullable"),
                x["is_primary_key"].alias("is_primary_key"),
            ),
        ).alias("columns")
    )
    out = listed.join(lists, "table_uid", "left")
    empty = F.array().cast(lists.schema["columns"].dataType)
    return out.select(
        *TABLE_KEYS,
        short_type(F.col("table_type")).alias("table_type"),
        "row_count",
        F.coalesce(F.col("columns"), empty).alias("columns"),
    )


def page_all_tables(catalog_tables: DataFrame, page_size: int = 1000) -> DataFrame:
    """Every table and view once, with its place in (table, schema, catalog) order and its page.

    The same rows a client gets by asking pages of ``page_size`` until none remains,
    computed as one distributed numbering instead of one query per page.
    """
    rows = catalog_tables.select(*TABLE_KEYS)
    numbered = with_positions(rows, [F.asc("table_name"), F.asc("schema_name"), F.asc("catalog_name")])
    return numbered.select(
        *TABLE_KEYS,
        "position",
        (F.floor((F.col("position") - 1) / page_size) + 1).cast("int").alias("page_number"),
    )


def relationship_ids(key_constraints: DataFrame) -> DataFrame:
    from tablescope.operators.references import relationship_id

    fk = key_constraints.where(F.col("constraint_type") == FK)
    return fk.select(
        "constraint_uid",
        F.col("table_name").alias("source_table"),
        F.col("column_name").alias("source_column"),
        F.col("ref_table_name").alias("target_table"),
        F.col("ref_column_name").alias("target_column"),
    ).withColumn(
        "relationship_id",
        relationship_id(F.col("source_table"), F.col("source_column"), F.col("target_table"), F.col("target_column")),
    )


def declared_foreign_keys(key_constraints: DataFrame) -> DataFrame:
    """One row per FOREIGN KEY constraint: its columns and referenced columns in key order."""
    fk = key_constraints.where(F.col("constraint_type") == FK)
    grouped = fk.groupBy(*TABLE_KEYS, "constraint_name").agg(
        F.array_sort(F.collect_list(F.struct("key_ordinal", "constraint_uid", "column_name", "ref_column_name"))).alias(
            "_parts"
        ),
        F.min("ref_schema_name").alias("_ref_schema"),
        F.min("ref_table_name").alias("ref_table"),
    )
    return grouped.select(
        *TABLE_KEYS,
        "constraint_name",
        F.transform("_parts", lambda x: x["column_name"]).alias("columns"),
        F.coalesce(F.col("_ref_schema"), F.col("schema_name")).alias("ref_schema"),
        "ref_table",
        F.transform("_parts", lambda x: x["ref_column_name"]).alias("ref_columns"),
    )


def catalog_pk_candidates(
    catalog_tables: DataFrame, catalog_columns: DataFrame, key_constraints: DataFrame
) -> DataFrame:
    """Declared PK and UNIQUE columns of a whole catalog, from metadata only."""
    kc = key_constraints.where(F.col("constraint_type").isin(PK, UNIQUE))
    sizes = kc.groupBy(*TABLE_KEYS, "constraint_name").agg(F.count(F.lit(1)).cast("int").alias("key_column_count"))
    cols = catalog_columns.join(catalog_tables.select("table_uid", *TABLE_KEYS), "table_uid").select(
        *TABLE_KEYS, "column_name", "data_type"
    )
    matched = kc.join(sizes, TABLE_KEYS + ["constraint_name"]).join(cols, TABLE_KEYS + ["column_name"])
    prefer_pk = Window.partitionBy(*TABLE_KEYS, "column_name").orderBy(
        F.when(F.col("constraint_type") == PK, 0).otherwise(1), "constraint_name", "constraint_uid"
    )
    picked = matched.withColumn("_pick", F.row_number().over(prefer_pk)).where(F.col("_pick") == 1)
    return picked.select(
        *TABLE_KEYS,
        "column_name",
        "data_type",
        "constraint_type",
        F.lit(True).alias("is_unique"),
        (F.col("constraint_type") == PK).alias("is_non_null"),
        F.lower(F.col("data_type")).isin(list(CATALOG_KEY_TYPES)).alias("is_pk_type"),
        "key_column_count",
        F.col("is_enforced").alias("constraint_enforced"),
    )


def fk_target_tables(
    catalog_tables: DataFrame,
    source_uid: int | None = None,
    tables=None,
    pattern: str | None = None,
    pk_candidates_only: bool = True,
) -> DataFrame:
    """Target tables of a reference search in the source table's schema.

    The source is the table with ``source_uid`` (the smallest table_uid by default).
    An explicit table list wins over a LIKE pattern, which wins over all tables; only
    base tables qualify and the source itself is excluded. Ordered by table name.
    """
    if source_uid is None:
        src = catalog_tables.orderBy("table_uid").limit(1)
    else:
        src = catalog_tables.where(F.col("table_uid") == source_uid)
    src = src.select(
        F.col("table_uid").alias("_src_uid"),
        F.col("catalog_name").alias("_src_catalog"),
        F.col("schema_name").alias("_src_schema"),
    )
    cand = catalog_tables.join(
        F.broadcast(src),  # one row
        (F.col("catalog_name") == F.col("_src_catalog")) & (F.col("schema_name") == F.col("_src_schema")),
    ).where((F.col("table_type") == BASE_TABLE) & (F.col("table_uid") != F.col("_src_uid")))
    if tables is not None:
        cand = cand.where(F.col("table_name").isin(list(tables)))
        filt = "tables: " + ", ".join(tables)
    elif pattern is not None:
        cand = cand.where(F.col("table_name").like(pattern))
        filt = f"pattern: {pattern}"
    else:
        filt = None
    scope = F.concat(
        F.lit("schema: "),
        F.col("schema_name"),
        F.lit((", " + filt) if filt else ""),
        F.lit(f", pk_candidates_only: {'true' if pk_candidates_only else 'false'}"),
    )
    numbered = with_positions(cand.select(*TABLE_KEYS), [F.asc("table_name")], "target_order")
    return numbered.select(
        F.col("target_order").cast("int").alias("target_order"), *TABLE_KEYS, scope.alias("search_scope")
    )


def row_counts(spark: SparkSession, tables: dict[str, DataFrame], unreadable=()) -> DataFrame:
    """Rows of every table in one job (union of counts); unreadable tables get null."""
    branches = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t, df in tables.items()
    ]
    if unreadable:
        branches.append(spark.createDataFrame([(t, None) for t in unreadable], "table_name string, row_count bigint"))
    return reduce(lambda a, b: a.unionByName(b), branches)


def table_inventory(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    key_constraints: DataFrame,
    catalog: str,
    schema: str,
    unreadable=(),
) -> DataFrame:
    """One row per table of a schema: type, row count, column count, declared PK flag."""
    counts = row_counts(spark, tables, unreadable)
    widths = spark.createDataFrame(
        [(t, len(df.schema.fields)) for t, df in tables.items()] + [(t, None) for t in unreadable],
        "table_name string, column_count int",
    )
    pk = (
        key_constraints.where(
            (F.col("constraint_type") == PK) & (F.col("catalog_name") == catalog) & (F.col("schema_name") == schema)
        )
        .select("table_name")
        .distinct()
        .withColumn("has_primary_key", F.lit(True))
    )
    return (
        counts.join(widths, "table_name")
        .join(pk, "table_name", "left")
        .select(
            F.lit(schema).alias("schema_name"),
            "table_name",
            F.lit("table").alias("table_type"),
            "row_count",
            "column_count",
            F.coalesce(F.col("has_primary_key"), F.lit(False)).alias("has_primary_key"),
        )
    )


def describe_table(spark: SparkSession, table: str, df: DataFrame, key_constraints: DataFrame) -> DataFrame:
    """Columns of one table in order with type, declared nullability and key roles.

    ``key_constraints`` must already be restricted to the table's catalog and schema.
    """
    rows = [(i + 1, f.name, type_text(f.dataType), bool(f.nullable)) for i, f in enumerate(df.schema.fields)]
    cols = spark.createDataFrame(rows, "ordinal_position int, column_name string, data_type string, is_nullable boolean")
    kc = key_constraints.where(F.col("table_name") == table)
    roles = kc.groupBy("column_name").agg(
        F.bool_or(F.col("constraint_type") == PK).alias("is_primary_key"),
        F.bool_or(F.col("constraint_type") == FK).alias("is_foreign_key"),
        F.min(F.when(F.col("constraint_type") == FK, F.struct("ref_schema_name", "ref_table_name", "ref_column_name"))).alias(
            "_ref"
        ),
    )
    out = cols.join(roles, "column_name", "left")
    return out.select(
        "ordinal_position",
        "column_name",
        "data_type",
        "is_nullable",
        F.coalesce(F.col("is_primary_key"), F.lit(False)).alias("is_primary_key"),
        F.coalesce(F.col("is_foreign_key"), F.lit(False)).alias("is_foreign_key"),
        F.col("_ref.ref_schema_name").alias("ref_schema"),
        F.col("_ref.ref_table_name").alias("ref_table"),
        F.col("_ref.ref_column_name").alias("ref_column"),
    )
