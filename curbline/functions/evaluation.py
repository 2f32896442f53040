"""An optimizer barrier that prevents Catalyst from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Catalyst pushes a filter below a projection by inlining the definition of every column it references, which
    duplicates work such as JSON parsing or a trigonometric series. A filter cannot be pushed below the generator that
    produces its column, so the columns are emitted by a single-row generator. Filters on other columns are still
    pushed down to the scan.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
