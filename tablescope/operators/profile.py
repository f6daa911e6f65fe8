"""Column profiling: counts, nulls, exact distinct values and a typed statistics block.

A profile of any number of columns runs as two kinds of work:

* a single aggregate per table over all chosen columns (counts, nulls, min, max,
  mean, sample standard deviation, lengths, date range, time-of-day flag). It is
  partially aggregated in every task, so base rows are never shuffled, and its one
  result row (bounded by the column count) is unpivoted on the driver;
* frequency tables ``(column, value) -> count`` of the non-null values, one per
  value type: columns of one type are unpivoted together with ``inline`` (values
  keep their type) and grouped in one shuffle. They are reduced to distinct counts
  and, for text columns, the k most frequent values. The partial aggregate before
  the shuffle folds a hot value to one row per task, never one task for all its rows.
  Values compare in their own type (NaN is one value, 0.0 equals -0.0, decimals by
  value) and become text only after aggregation;
* bit words for the distinct values of integers, dates and timestamps: 64 neighbouring values
  share one group, whose bits say which of them occur. Ids and dates lie close together, so a
  column of ten million ids shuffles some hundred thousand words; scattered values cost no more
  than a frequency table.

Columns of long texts are counted by a short key (the text's beginning and its SHA-256), and
only the most frequent ones are looked up again in full.

Several ``count(distinct)`` in one aggregate would plan an ``Expand`` that copies
every row once per column; grouping by (column, value) per type avoids it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.like import like
from tablescope.functions.types import category, type_text
from tablescope.sources.written import written

BLOCKS_ALL = frozenset({"numeric", "datetime", "string", "top"})

PROFILE_STRUCT_FIELDS = [
    ("table_name", T.StringType()),
    ("column_name", T.StringType()),
    ("ordinal_position", T.IntegerType()),
    ("data_type", T.StringType()),
    ("category", T.StringType()),
    ("total_rows", T.LongType()),
    ("non_null_count", T.LongType()),
    ("min_value", T.DoubleType()),
    ("max_value", T.DoubleType()),
    ("mean_value", T.DoubleType()),
    ("std_dev", T.DoubleType()),
    ("min_date", T.TimestampNTZType()),
    ("max_date", T.TimestampNTZType()),
    ("date_range_days", T.IntegerType()),
    ("has_time_component", T.BooleanType()),
    ("min_length", T.IntegerType()),
    ("max_length", T.IntegerType()),
    ("avg_length", T.DoubleType()),
]

TOP_VALUES_TYPE = T.ArrayType(
    T.StructType([T.StructField("value", T.StringType()), T.StructField("frequency", T.LongType())])
)


@dataclass(frozen=True)
class ColumnRef:
    """One column of one table, with its 1-based position and Spark type."""

    table: str
    name: str
    ordinal: int
    dtype: T.DataType

    @property
    def category(self) -> str:
        return category(self.dtype)


class ColumnNotFoundError(LookupError):
    def __init__(self, table: str, missing):
        names = ", ".join(missing)
        super().__init__(f"column(s) {names} do not exist in table '{table}'")
        self.missing = list(missing)


def choose_columns(df: DataFrame, table: str = "", names=None, pattern: str | None = None) -> list[str]:
    """Pick columns: an explicit list wins (its order kept), else a LIKE pattern, else all.

    Unknown listed names raise ColumnNotFoundError naming them; a pattern that matches
    nothing gives an empty list.
    """
    if names is not None:
        existing = set(df.columns)
        missing = [n for n in names if n not in existing]
        if missing:
            raise ColumnNotFoundError(table, missing)
        return list(names)
    if pattern is not None:
        return [c for c in df.columns if like(c, pattern)]
    return list(df.columns)


def column_refs(table: str, df: DataFrame, names=None) -> list[ColumnRef]:
    positions = {f.name: (i + 1, f.dataType) for i, f in enumerate(df.schema.fields)}
    chosen = df.columns if names is None else names
    return [ColumnRef(table, n, positions[n][0], positions[n][1]) for n in chosen]


def _null(dt: T.DataType) -> Column:
    return F.lit(None).cast(dt)


def grouping_value(c: Column, dt: T.DataType) -> Column:
    """A value that groups like the column: maps become their sorted entries."""
    if isinstance(dt, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def _typed_aggregates(ref: ColumnRef, i: int, blocks) -> list[Column]:
    """Aggregate expressions of one column, aliased ``_p{i}_<field>``."""
    c = F.col(f"`{ref.name}`")
    cat = ref.category
    out = [F.count(c).alias(f"_p{i}_non_null_count")]
    if cat == "numeric" and "numeric" in blocks:
        d = c.cast("double")
        out += [
            F.min(d).alias(f"_p{i}_min_value"),
            F.max(d).alias(f"_p{i}_max_value"),
            F.avg(d).alias(f"_p{i}_mean_value"),
            F.stddev_samp(d).alias(f"_p{i}_std_dev"),
        ]
    if cat == "datetime" and "datetime" in blocks:
        ts = c.cast("timestamp_ntz")
        out += [F.min(ts).alias(f"_p{i}_min_date"), F.max(ts).alias(f"_p{i}_max_date")]
        if isinstance(ref.dtype, T.DateType):
            out.append(F.lit(False).alias(f"_p{i}_has_time_component"))
        else:
            midnight = ts.cast("date").cast("timestamp_ntz")
            out.append(F.coalesce(F.bool_or(ts != midnight), F.lit(False)).alias(f"_p{i}_has_time_component"))
    if cat == "string" and "string" in blocks:
        n = F.char_length(c)
        out += [
            F.min(n).alias(f"_p{i}_min_length"),
            F.max(n).alias(f"_p{i}_max_length"),
            F.avg(n).cast("double").alias(f"_p{i}_avg_length"),
        ]
    return out


def _typed_row(ref: ColumnRef, i: int, row) -> tuple:
    """One per-column result row from the table's single aggregate row."""
    values = row.asDict()
    out = []
    for name, _dt in PROFILE_STRUCT_FIELDS:
        if name == "table_name":
            v = ref.table
        elif name == "column_name":
            v = ref.name
        elif name == "ordinal_position":
            v = ref.ordinal
        elif name == "data_type":
            v = type_text(ref.dtype)
        elif name == "category":
            v = ref.category
        elif name == "total_rows":
            v = values["_total_rows"]
        elif name == "date_range_days":
            lo, hi = values.get(f"_p{i}_min_date"), values.get(f"_p{i}_max_date")
            v = (hi.date() - lo.date()).days if lo is not None and hi is not None else None
        else:
            v = values.get(f"_p{i}_{name}")
        out.append(v)
    return tuple(out)


def typed_stats(table: str, df: DataFrame, refs: list[ColumnRef], blocks=BLOCKS_ALL) -> list[tuple]:
    """Job (a): one partial aggregate over all chosen columns of a table; a row per column.

    The aggregate yields a single row (its size is bounded by the column count), so it
    is fetched and unpivoted on the driver.
    """
    aggs = [F.count(F.lit(1)).alias("_total_rows")]
    for i, ref in enumerate(refs):
        aggs += _typed_aggregates(ref, i, blocks)
    row = df.agg(*aggs).collect()[0]
    return [_typed_row(ref, i, row) for i, ref in enumerate(refs)]


# Columns per typed aggregate: wider tables are split so plans and generated code stay
# small; each chunk reads only its own columns, so the bytes read do not grow.
TYPED_CHUNK_COLUMNS = 200


TYPED_SCHEMA = T.StructType([T.StructField(n, dt) for n, dt in PROFILE_STRUCT_FIELDS])


def typed_stats_rows(per_table: dict[str, tuple[DataFrame, list[ColumnRef]]], blocks=BLOCKS_ALL) -> list[tuple]:
    """Typed statistics of several tables; the per-table (per-chunk) aggregates run as concurrent jobs."""
    items = [
        (t, df, refs[i : i + TYPED_CHUNK_COLUMNS])
        for t, (df, refs) in per_table.items()
        for i in range(0, len(refs), TYPED_CHUNK_COLUMNS)
    ]
    workers = max(1, min(4, len(items)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        parts = list(pool.map(lambda x: typed_stats(x[0], x[1], x[2], blocks), items))
    return [r for part in parts for r in part]


def frequencies(df: DataFrame, ref: ColumnRef) -> DataFrame:
    """Frequency table (v, f) of the non-null values of one column, in the column's own type."""
    v = grouping_value(F.col(f"`{ref.name}`"), ref.dtype)
    return df.select(v.alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("f"))


def frequency_value(ref: ColumnRef) -> tuple[str, Column]:
    """(type key, value) a column is counted by in the frequency tables.

    Types are widened only where the cast keeps every value apart (integers to bigint,
    float to double, decimals of one scale to precision 18 or 38, dates to their midnight), so
    counts stay exact while fewer frequency tables - fewer shuffles - are needed.
    """
    c = F.col(f"`{ref.name}`")
    dt = ref.dtype
    if isinstance(dt, T.IntegralType):
        return "bigint", c.cast("bigint")
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return "double", c.cast("double")
    if isinstance(dt, T.DecimalType):
        widest = T.DecimalType(18 if dt.precision <= 18 else 38, dt.scale)  # up to 18 digits fit a long
        return widest.simpleString(), c.cast(widest)
    if isinstance(dt, (T.DateType, T.TimestampNTZType)):
        return "timestamp_ntz", c.cast("timestamp_ntz")
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return "string", c.cast("string")
    if isinstance(dt, T.MapType):
        return "entries:" + dt.simpleString(), grouping_value(c, dt)
    return dt.simpleString(), c


def _value_type_key(ref: ColumnRef) -> str:
    return frequency_value(ref)[0]


LONG_TEXT = 96  # characters from which on a text of a column of long texts is counted by its key
KEY_START = 32  # characters of the text that its key begins with


def text_key(c: Column) -> Column:
    """A key for texts of any length: short ones stand for themselves, others for their beginning and SHA-256.

    The keys of long texts have exactly ``LONG_TEXT`` characters, and no short text is that long.
    """
    return F.when(F.char_length(c) < LONG_TEXT, c).otherwise(F.concat(F.substring(c, 1, KEY_START), F.sha2(c.cast("binary"), 256)))


def word_code(ref: ColumnRef, spark) -> Column | None:
    """A bigint that tells a column's values apart and keeps neighbours together; None for other types.

    A timestamp is its seconds in the lower 44 bits and its microseconds above them, so that
    whole seconds are neighbours. Local timestamps have a code only in a session without
    clock changes, where they convert one to one.
    """
    c = F.col(f"`{ref.name}`")
    if isinstance(ref.dtype, (T.IntegralType, T.BooleanType)):
        return c.cast("bigint")
    if isinstance(ref.dtype, T.DateType):
        return F.unix_date(c).cast("bigint")
    plain = isinstance(ref.dtype, T.TimestampNTZType) and spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "GMT", "Z")
    if plain or isinstance(ref.dtype, T.TimestampType):
        ts = c.cast("timestamp")
        rest = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
        return F.shiftleft(rest, 44).bitwiseOR(F.unix_seconds(ts).bitwiseAND(F.lit((1 << 44) - 1)))
    return None


def distinct_words(tables: dict[str, DataFrame], refs: list[ColumnRef]) -> DataFrame:
    """(table_name, column_name, distinct_count) of columns that have a ``word_code``."""
    spark = next(iter(tables.values())).sparkSession
    per_table: dict[str, list[Column]] = {}
    for cid, ref in enumerate(refs):
        per_table.setdefault(ref.table, []).append(F.struct(F.lit(cid).alias("cid"), word_code(ref, spark).alias("v")))
    codes = reduce(DataFrame.unionByName, [tables[t].select(F.inline(F.array(*pairs))) for t, pairs in per_table.items()])
    bit = F.expr("shiftleft(1L, cast(v & 63 AS int))")
    words = codes.where("v IS NOT NULL").groupBy("cid", F.shiftright("v", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    counts = words.groupBy("cid").agg(F.sum(F.bit_count("bits")).cast("bigint").alias("n"))
    found = _ids(refs, spark).join(counts, "cid", "left")
    return found.select("table_name", "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("distinct_count"))


def distinct_values(tables: dict[str, DataFrame], refs: list[ColumnRef], freqs=None, counted: list[ColumnRef] | None = None) -> DataFrame:
    """(table_name, column_name, distinct_count) of all columns, by bit words where their type allows.

    ``counted`` are the columns that the frequency tables ``freqs`` cover already.
    """
    spark = next(iter(tables.values())).sparkSession
    in_words = [r for r in refs if word_code(r, spark) is not None]
    rest = counted if counted is not None else [r for r in refs if r not in in_words]
    parts = [distinct_words(tables, in_words)] if in_words else []
    if rest:
        parts.append(distinct_counts(tables, rest, freqs).select("table_name", "column_name", "distinct_count"))
    return reduce(DataFrame.unionByName, parts)


def frequency_tables(
    tables: dict[str, DataFrame], refs: list[ColumnRef], long_texts: list[ColumnRef] = (), slices: int = 1
) -> dict[str, DataFrame]:
    """Frequency tables (cid, v, f) of many columns, one per value type.

    Columns sharing a type are unpivoted together (``inline`` of (cid, value) pairs,
    values kept in their own type) and the tables' pieces are unioned, so one
    ``groupBy(cid, v)`` - one shuffle - serves every column of that type. ``cid`` is the
    column's index in ``refs``. Each value appears once per row and column, as in a
    per-column branch; the partial aggregate before the shuffle folds a hot value to one
    row per task. Columns among ``long_texts`` are counted by ``text_key``, in a table of
    their own. With ``slices``, only values of one of so many hash slices are counted.
    """

    def value(ref: ColumnRef) -> Column:
        v = frequency_value(ref)[1]
        if ref in long_texts:
            v = text_key(v)
        return v if slices == 1 else F.when(F.pmod(F.xxhash64(v), F.lit(slices)) == 0, v)

    by_type: dict[str, dict[str, list[tuple[int, ColumnRef]]]] = {}
    for cid, ref in enumerate(refs):
        key = "long" if ref in long_texts else _value_type_key(ref)
        by_type.setdefault(key, {}).setdefault(ref.table, []).append((cid, ref))
    out = {}
    for key, per_table in by_type.items():
        pieces = []
        for table, items in per_table.items():
            pairs = F.array(
                *[F.struct(F.lit(cid).alias("cid"), value(r).alias("v")) for cid, r in items]
            )
            pieces.append(tables[table].select(F.inline(pairs)))
        values = reduce(lambda a, b: a.unionByName(b), pieces)
        out[key] = (
            values.where(F.col("v").isNotNull()).groupBy("cid", "v").agg(F.count(F.lit(1)).cast("bigint").alias("f"))
        )
    return out


def _ids(refs: list[ColumnRef], spark) -> DataFrame:
    return spark.createDataFrame(
        [(cid, r.table, r.name) for cid, r in enumerate(refs)], "cid int, table_name string, column_name string"
    )


def distinct_counts(tables: dict[str, DataFrame], refs: list[ColumnRef], freqs=None) -> DataFrame:
    """Distinct non-null count, largest frequency and repeated values of every column.

    The frequency tables are reduced to (cid, f) and unioned, so one small aggregate
    serves all columns. Columns with no value get distinct_count 0.
    Columns: table_name, column_name, distinct_count, max_frequency, repeated_values.
    """
    freqs = freqs if freqs is not None else frequency_tables(tables, refs)
    spark = next(iter(tables.values())).sparkSession
    counts = reduce(lambda a, b: a.unionByName(b), [f.select("cid", "f") for f in freqs.values()])
    # Every frequency is at least 1, so count_if(f > 0) is the row count; unlike count(*)
    # it keeps the frequency in use, so this branch and the top values share one shuffle
    # of each type instead of the optimizer planning a second, count-free one.
    stats = counts.groupBy("cid").agg(
        F.count_if(F.col("f") > 0).cast("bigint").alias("distinct_count"),
        F.max("f").cast("bigint").alias("max_frequency"),
        F.count_if(F.col("f") > 1).cast("bigint").alias("repeated_values"),
    )
    return _ids(refs, spark).join(stats, "cid", "left").select(
        "table_name",
        "column_name",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "max_frequency",
        F.coalesce(F.col("repeated_values"), F.lit(0)).cast("bigint").alias("repeated_values"),
    )


def top_values_long(tables: dict[str, DataFrame], refs: list[ColumnRef], k: int = 10, freqs=None) -> DataFrame:
    """The k most frequent non-null values per text column: frequency desc, then value in binary order.

    ``row_number() <= k`` over the column lets Spark keep only k rows per column in
    every task before the shuffle (WindowGroupLimit), so the exchange carries k rows per
    column and task however many distinct values a column holds.
    """
    text_refs = {cid for cid, r in enumerate(refs) if r.category == "string"}
    freqs = freqs if freqs is not None else frequency_tables(tables, refs)
    spark = next(iter(tables.values())).sparkSession
    # Frequency tables hold one value type each, so the text ones are picked by type; no
    # filter on the column id, which Spark would push below the shuffle and so keep the
    # distinct counts and the top values from sharing one exchange.
    text_types = {_value_type_key(r) for cid, r in enumerate(refs) if cid in text_refs}
    branches = [
        f.select("cid", F.col("v").cast("string").alias("value"), F.col("f").alias("frequency"))
        for key, f in freqs.items()
        if key in text_types
    ]
    if not branches and "long" not in freqs:
        return spark.createDataFrame(
            [], "table_name string, column_name string, rank int, value string, frequency bigint"
        )
    if "long" in freqs:
        branches.append(long_frequent_texts(tables, refs, freqs["long"], k))
    longform = reduce(lambda a, b: a.unionByName(b), branches)
    w = Window.partitionBy("cid").orderBy(F.desc("frequency"), F.asc("value"))
    ranked = longform.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(_ids(refs, spark)), "cid").select(  # one row per column
        "table_name", "column_name", F.col("rank").cast("int").alias("rank"), "value", "frequency"
    )


def long_frequent_texts(tables: dict[str, DataFrame], refs: list[ColumnRef], keys: DataFrame, k: int) -> DataFrame:
    """(cid, value, frequency) of texts that may be among the k most frequent, from frequencies by ``text_key``.

    Texts rank by frequency and their first characters; those equal in both at the k-th place
    all stay. The few keys left are written, and only their texts are read again.
    """
    w = Window.partitionBy("cid").orderBy(F.desc("f"), F.substring("v", 1, KEY_START))
    found = written(keys.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).select("cid", "v", "f"), "frequent-texts")
    texts = []
    for table, df in tables.items():
        columns = [(cid, F.col(f"`{r.name}`").cast("string")) for cid, r in enumerate(refs) if r.table == table and r.category == "string"]
        if columns:
            pairs = F.array(*[F.struct(F.lit(cid).alias("cid"), F.when(F.char_length(c) >= LONG_TEXT, c).alias("text")) for cid, c in columns])
            texts.append(df.select(F.inline(pairs)).where("text IS NOT NULL"))
    texts = reduce(DataFrame.unionByName, texts).withColumn("v", text_key(F.col("text")))
    whole = texts.join(found.where(F.char_length("v") == LONG_TEXT).select("cid", "v"), ["cid", "v"]).groupBy("cid", "v", "text").agg(F.lit(1))
    return found.join(whole, ["cid", "v"], "left").select("cid", F.coalesce("text", "v").alias("value"), F.col("f").alias("frequency"))


def top_values_arrays(top_long: DataFrame) -> DataFrame:
    """Fold top-k rows (at most k per column) into one ordered array per column."""
    return top_long.groupBy("table_name", "column_name").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "value", "frequency"))),
            lambda x: F.struct(x["value"].alias("value"), x["frequency"].alias("frequency")),
        ).alias("top_values")
    )


def profile(
    tables: dict[str, DataFrame],
    columns: dict[str, list[str]] | None = None,
    blocks=BLOCKS_ALL,
    distinct: bool = True,
    top_k: int = 10,
) -> DataFrame:
    """Profile the chosen columns of several tables; one row per (table, column).

    ``columns`` maps a table to the names to profile (all columns when absent).
    Columns: table_name, column_name, ordinal_position, data_type, category,
    total_rows, distinct_count, null_count, null_percentage, the numeric block
    (min_value, max_value, mean_value, std_dev), the datetime block (min_date,
    max_date, date_range_days, has_time_component), the string block (min_length,
    max_length, avg_length, top_values). Blocks that do not fit a column are null.
    """
    refs_by_table = {
        t: column_refs(t, df, None if columns is None else columns.get(t, [])) for t, df in tables.items()
    }
    all_refs = [r for refs in refs_by_table.values() for r in refs]
    if not all_refs:
        raise ValueError("no columns to profile")
    spark = next(iter(tables.values())).sparkSession
    rows = typed_stats_rows({t: (tables[t], refs) for t, refs in refs_by_table.items()}, blocks)
    out = spark.createDataFrame(rows, TYPED_SCHEMA)
    mean_length = dict(zip(all_refs, (r[-1] or 0 for r in rows), strict=True))
    long_texts = [r for r in all_refs if mean_length[r] >= LONG_TEXT]
    keys = ["table_name", "column_name"]
    text_refs = [r for r in all_refs if r.category == "string"]
    wants_top = "top" in blocks and text_refs and top_k > 0
    counted = [r for r in all_refs if word_code(r, spark) is None] if distinct else text_refs
    freqs = frequency_tables(tables, counted, long_texts) if counted and (distinct or wants_top) else None
    if freqs and "long" in freqs and wants_top:  # read three times below
        freqs["long"] = written(freqs["long"], "text-frequencies")
    if distinct:
        out = out.join(distinct_values(tables, all_refs, freqs, counted), keys, "left")
    else:
        out = out.withColumn("distinct_count", _null(T.LongType()))
    if wants_top:
        out = out.join(top_values_arrays(top_values_long(tables, counted, top_k, freqs)), keys, "left")
        # A text column with no non-null value has an empty list of frequent values.
        out = out.withColumn(
            "top_values",
            F.when(
                (F.col("category") == "string") & F.col("top_values").isNull(),
                F.array().cast(TOP_VALUES_TYPE),
            ).otherwise(F.col("top_values")),
        )
    else:
        out = out.withColumn("top_values", _null(TOP_VALUES_TYPE))
    null_count = F.col("total_rows") - F.col("non_null_count")
    return out.select(
        "table_name",
        "column_name",
        "ordinal_position",
        "data_type",
        "category",
        "total_rows",
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        null_count.cast("bigint").alias("null_count"),
        F.when(F.col("total_rows") == 0, F.lit(0.0))
        .otherwise(null_count * 100.0 / F.col("total_rows"))
        .cast("double")
        .alias("null_percentage"),
        "min_value",
        "max_value",
        "mean_value",
        "std_dev",
        "min_date",
        "max_date",
        "date_range_days",
        "has_time_component",
        "min_length",
        "max_length",
        "avg_length",
        "top_values",
        "non_null_count",
    )


def sketch_value(c: Column, dt: T.DataType) -> Column:
    """Value fed to the distinct-count sketch, as bigint, string or binary.

    Floats become text after -0.0 is read as 0.0 (text of a double is unique per value
    and NaN is always 'NaN'); other types keep their text form, unique per value.
    """
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("bigint")
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        d = c.cast("double")
        return F.when(d == 0.0, F.lit("0.0")).otherwise(d.cast("string"))
    if isinstance(dt, T.BinaryType):
        return c
    return c.cast("string")


def approx_profile(tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Exact rows and nulls, estimated distinct non-null values, for every scalar column; one pass.

    Each column feeds an HLL sketch (``hll_sketch_agg``, 2^lg_k buckets, about
    0.8 % relative standard error at lg_k = 14; small counts are exact). Sketches are
    kept as one binary buffer per column and task and merged after one small shuffle,
    so base rows are never shuffled. Boolean, numeric, date, timestamp and string
    columns are covered.
    """
    wanted = (T.BooleanType, T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)
    frames = []
    for table, df in tables.items():
        refs = [r for r in column_refs(table, df) if isinstance(r.dtype, wanted)]
        if not refs:
            continue
        aggs = [F.count(F.lit(1)).alias("_total_rows")]
        for i, r in enumerate(refs):
            c = F.col(f"`{r.name}`")
            aggs += [
                F.count(c).alias(f"_n{i}"),
                F.hll_sketch_agg(sketch_value(c, r.dtype), lg_k).alias(f"_d{i}"),
            ]
        one = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(r.name).alias("column_name"),
                    F.col("_total_rows").cast("bigint").alias("total_rows"),
                    (F.col("_total_rows") - F.col(f"_n{i}")).cast("bigint").alias("null_count"),
                    F.hll_sketch_estimate(F.col(f"_d{i}")).cast("bigint").alias("approx_distinct"),
                )
                for i, r in enumerate(refs)
            ]
        )
        frames.append(one.select(F.explode(rows).alias("p")).select("p.*"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact duplicate rows per table: total_rows, distinct_rows, duplicate_rows, duplicated_groups.

    Rows are grouped on all columns (maps as sorted entries); the partial aggregate per
    task folds repeated rows before the shuffle, so a row copied a million times costs
    one row per task. duplicate_rows = total_rows - distinct_rows; duplicated_groups
    counts distinct rows that occur more than once.
    """
    frames = []
    for table, df in tables.items():
        keys = [grouping_value(F.col(f"`{f.name}`"), f.dataType).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
        counts = df.select(*keys).groupBy(*[f"c{i}" for i in range(len(keys))]).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            counts.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count_if(F.col("n") > 0).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("n") > 1).cast("bigint").alias("duplicated_groups"),
            ).select(
                F.lit(table).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
                "duplicated_groups",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)
