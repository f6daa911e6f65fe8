"""Type text, profile categories and comparison families of Spark data types."""

from __future__ import annotations

from pyspark.sql import types as T

# Type texts that count as key types by default (integral types).
KEY_TYPES = ("int", "bigint", "smallint", "tinyint")

# Catalog type names that count as key types when reading a catalog export.
CATALOG_KEY_TYPES = ("int", "bigint", "smallint", "tinyint", "uniqueidentifier")


def type_text(dt: T.DataType) -> str:
    """Lower-case Spark type text, e.g. ``bigint``, ``decimal(10,2)``, ``timestamp_ntz``."""
    return dt.simpleString().lower()


def category(dt: T.DataType) -> str:
    """Profile category: numeric, datetime, string or other."""
    if isinstance(dt, T.NumericType):
        return "numeric"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return "string"
    return "other"


def family(dt: T.DataType) -> str:
    """Comparison family for value overlap: values meet only within one family."""
    if isinstance(dt, T.IntegralType):
        return "integer"
    if isinstance(dt, (T.FractionalType,)):
        return "fractional"
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return "string"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "temporal"
    return "other"


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, T.IntegralType)


def is_groupable(dt: T.DataType) -> bool:
    """True when a column of this type can be a grouping key as it is."""
    if isinstance(dt, T.MapType):
        return False
    if isinstance(dt, T.ArrayType):
        return is_groupable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(is_groupable(f.dataType) for f in dt.fields)
    return True


def is_scalar_key_type(dt: T.DataType) -> bool:
    """Boolean, numeric, date, timestamp, string or binary: types a single-column key may have."""
    return isinstance(
        dt,
        (
            T.BooleanType,
            T.NumericType,
            T.DateType,
            T.TimestampType,
            T.TimestampNTZType,
            T.StringType,
            T.CharType,
            T.VarcharType,
            T.BinaryType,
        ),
    )


def matches_key_types(dt: T.DataType, key_types) -> bool:
    """Key-type filter on the lower-case type text; an empty filter lets every type pass."""
    if key_types is None:
        key_types = KEY_TYPES
    if len(key_types) == 0:
        return True
    return type_text(dt) in {t.lower() for t in key_types}
