"""Normalization of manually entered text, and strict parsing of strings into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint, trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Patterns a string must match before it is cast. A plain cast also accepts "yes", "8d", "2019" and zoned timestamps.
_TYPE_PATTERNS = {
    IntegerType(): r"[+-]?\d+",
    LongType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN",
    BooleanType(): r"(?i)true|false",
    TimestampNTZType(): r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?",
}


def normalize_key(column: str) -> Column:
    """Trim spaces and upper-case a column for use as a key. Return null if the result is empty."""
    return expr(f"CASE WHEN trim({column}) != '' THEN upper(trim({column})) END")


def normalize_text(column: str) -> Column:
    """Trim spaces, upper-case, and collapse consecutive spaces into one."""
    return expr(f"regexp_replace(upper(trim({column})), '  +', ' ')")


def parse_as_type(column: Column, data_type: DataType) -> Column:
    """Parse a string column as `data_type`. Return null for values that are not valid for that type."""
    if data_type == StringType():
        return column
    return when(
        column.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"),
        column.try_cast(data_type),
    )


def number(column: str) -> Column:
    """Parse a string column as a finite double, ignoring surrounding spaces. Return null for invalid values."""
    value = parse_as_type(trim(column), DoubleType())
    return when(F.abs(value) < float("inf"), value)


def parse_integer(column: str) -> Column:
    """Parse a string column as an integer, accepting both "8" and "8.0". Return null for invalid values."""
    value = number(column)
    return when(value == rint(value), value.try_cast("int"))
