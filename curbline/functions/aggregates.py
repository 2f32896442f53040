"""Helpers for building the sum aggregations used by most tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_measures(measures: Mapping[str, str]) -> list[Column]:
    """Build sum aggregates from a mapping of output column name to SQL expression."""
    return [F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the same name."""
    return sum_measures({name: name for name in columns})
