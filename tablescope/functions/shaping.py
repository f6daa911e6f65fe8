"""Display shaping of values as Spark column expressions.

Each shaper returns (shaped value, was-cut flag). Everything is a built-in
expression (higher-order functions for lists and maps), so shaping runs inside
whole-stage code generation on batches and streams alike.

* text longer than the limit: its first ``limit`` code points + ``... (N chars total)``;
* binary: ``<binary: HEX (L bytes)>``, only the first 32 bytes shown, always flagged;
* timestamps: ``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` when the microseconds are not 0;
  dates ``YYYY-MM-DD``; never shifted by a session zone;
* decimals: the nearest double;
* lists, map values and structs: shaped element by element, flag is any element's flag
  (map keys are kept: cut keys could collide).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text limit bounds and default (code points), and bytes shown of a binary value.
TEXT_LIMIT_MIN = 100
TEXT_LIMIT_MAX = 10000
TEXT_LIMIT_DEFAULT = 1000
BINARY_PREVIEW_BYTES = 32


def check_text_limit(limit: int) -> int:
    if not (TEXT_LIMIT_MIN <= limit <= TEXT_LIMIT_MAX):
        raise ValueError(f"text limit must be between {TEXT_LIMIT_MIN} and {TEXT_LIMIT_MAX}, got {limit}")
    return limit


def shape_text(c: Column, limit: int) -> tuple[Column, Column]:
    n = F.char_length(c)
    cut = F.concat(F.substring(c, 1, limit), F.lit("... ("), n.cast("string"), F.lit(" chars total)"))
    flag = F.coalesce(n > limit, F.lit(False))
    return F.when(n > limit, cut).otherwise(c), flag


def shape_binary(c: Column) -> tuple[Column, Column]:
    n = F.octet_length(c)
    head = F.lower(F.hex(F.substring(c, 1, BINARY_PREVIEW_BYTES)))
    dots = F.when(n > BINARY_PREVIEW_BYTES, F.lit("...")).otherwise(F.lit(""))
    shaped = F.concat(F.lit("<binary: "), head, dots, F.lit(" ("), n.cast("string"), F.lit(" bytes)>"))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(shaped), c.isNotNull()


def shape_timestamp(c: Column) -> Column:
    full = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def shape_date(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def shape_value(c: Column, dt: T.DataType, limit: int) -> tuple[Column, Column]:
    """Shape any value by its type; returns (shaped value, flag)."""
    false = F.lit(False)
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return shape_text(c, limit)
    if isinstance(dt, T.BinaryType):
        return shape_binary(c)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return shape_timestamp(c.cast("timestamp_ntz") if isinstance(dt, T.TimestampNTZType) else c), false
    if isinstance(dt, T.DateType):
        return shape_date(c), false
    if isinstance(dt, T.DecimalType):
        return c.cast("double"), false
    if isinstance(dt, T.ArrayType):
        if not needs_shaping(dt.elementType):
            return c, false
        shaped = F.transform(c, lambda x: shape_value(x, dt.elementType, limit)[0])
        flag = F.coalesce(F.exists(c, lambda x: shape_value(x, dt.elementType, limit)[1]), false)
        return shaped, flag
    if isinstance(dt, T.MapType):
        # Keys stay as they are (cut keys could collide); values are shaped.
        if not needs_shaping(dt.valueType):
            return c, false
        shaped = F.transform_values(c, lambda k, v: shape_value(v, dt.valueType, limit)[0])
        flag = F.coalesce(F.exists(F.map_values(c), lambda v: shape_value(v, dt.valueType, limit)[1]), false)
        return shaped, flag
    if isinstance(dt, T.StructType):
        if not any(needs_shaping(f.dataType) for f in dt.fields):
            return c, false
        parts = [shape_value(c[f.name], f.dataType, limit) for f in dt.fields]
        shaped = F.when(c.isNull(), F.lit(None)).otherwise(
            F.struct(*[p[0].alias(f.name) for p, f in zip(parts, dt.fields)])
        )
        flag = false
        for p in parts:
            flag = flag | F.coalesce(p[1], false)
        return shaped, F.when(c.isNull(), false).otherwise(flag)
    return c, false


def needs_shaping(dt: T.DataType) -> bool:
    if isinstance(
        dt,
        (T.StringType, T.CharType, T.VarcharType, T.BinaryType, T.TimestampType, T.TimestampNTZType, T.DateType, T.DecimalType),
    ):
        return True
    if isinstance(dt, T.ArrayType):
        return needs_shaping(dt.elementType)
    if isinstance(dt, T.MapType):
        return needs_shaping(dt.valueType)
    if isinstance(dt, T.StructType):
        return any(needs_shaping(f.dataType) for f in dt.fields)
    return False


def cut_flag(c: Column, dt: T.DataType, limit: int) -> Column | None:
    """Flag of values that shaping would cut, or None for types never cut."""
    if not can_be_cut(dt):
        return None
    return shape_value(c, dt, limit)[1]


def can_be_cut(dt: T.DataType) -> bool:
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType, T.BinaryType)):
        return True
    if isinstance(dt, T.ArrayType):
        return can_be_cut(dt.elementType)
    if isinstance(dt, T.MapType):
        return can_be_cut(dt.valueType)
    if isinstance(dt, T.StructType):
        return any(can_be_cut(f.dataType) for f in dt.fields)
    return False
