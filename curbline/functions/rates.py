"""Division and rounding rules used by the published tables. Division by zero never raises an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide


def round_scaled(value: Column, decimals: int) -> Column:
    """Scale, round half to even and unscale in double precision: 23/40 gives 0.57, whereas `bround` gives 0.58."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def format_one_decimal(value: str) -> Column:
    """Format as a locale-independent string with one decimal place, rounding the exact binary value half to even."""
    return expr(f"format_number({value}, '0.0')")


def is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def divide_counts(part: str, whole: str) -> Column:
    """Return `part / whole` for two counts. 0/0 gives null and any other division by zero gives Infinity."""
    return expr(
        f"IF({whole} = 0 AND {part} > 0, double('inf'), try_divide({part}, {whole}))"
    )


def percent_rate(part: str, whole: str) -> Column:
    """Return the rate used in time series: a percentage rounded to two decimals, or null for 0/0."""
    return round_scaled(divide_counts(part, whole) * 100, 2)


def segment_rate(part: str, whole: str) -> Column:
    """Return the rate used in segment summaries: a fraction rounded to two decimals, or 0 for 0/0."""
    return coalesce(round_scaled(divide_counts(part, whole), 2), lit(0.0))


def community_rate(part: str, whole: str) -> Column:
    """Return the rate used in community summaries: an unrounded fraction, or 0 if the denominator is zero."""
    return coalesce(try_divide(part, whole), lit(0.0))
