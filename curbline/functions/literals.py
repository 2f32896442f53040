"""Spark SQL literals from Python values, for formulas that are more readable as SQL than as chained Column calls."""


def sql_double(value: float) -> str:
    """Format a value as an exact DOUBLE literal. Without the `D` suffix, Spark would parse it as a DECIMAL."""
    return f"({float(value)!r}D)"


def sql_text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
