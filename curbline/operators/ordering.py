"""Skew-resistant running totals, ranks and as-of joins that never process a whole group in one task.

A window function sorts each partition key in a single task, which fails when one key holds much of the data or
when there is no key at all. These operators split the sort order into ranges, process each range independently,
and exchange only one summary row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    desc_nulls_last,
    expr,
    row_number,
    spark_partition_id,
)

from curbline.functions.calendar import epoch_day
from curbline.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    output_column: str,
    value_expr: str,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_column`, the inclusive cumulative sum of the integer SQL expression `value_expr` per `by` group.

    `order_by` must have no ties within a group, and the `by` columns must not be null.
    """
    # Materialize because range boundaries are sampled and would otherwise differ between the two reads below.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_stretch", spark_partition_id()
        )
    )
    range_keys = [*by, "_stretch"]
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(expr(f"sum({value_expr}) AS _total"))
        .select(*range_keys, F.sum("_total").over(preceding_ranges).alias("_carried"))
        .where("_carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Only a partition's first group can start in an earlier one, so at most one row per shuffle partition is broadcast.
    return (
        partitioned.join(broadcast(offsets), range_keys, "left")
        .withColumn(
            output_column,
            F.sum(expr(value_expr)).over(running_window)
            + expr("coalesce(_carried, 0)"),
        )
        .select(*df.columns, output_column)
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_column`, the 1-based row number within each `by` group."""
    return with_running_total(df, output_column, "1", order_by, by)


def top_n_per_group(
    df: DataFrame,
    limit: int | None,
    rank_column: str,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `limit` rows of each `by` group (all rows if None), numbered from 1 in `rank_column`."""
    if limit is None:
        return with_row_number(df, rank_column, order_by, by)
    # Up to this threshold, Spark applies the group limit within each task before the shuffle.
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_column, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked = with_row_number(df, rank_column, order_by, by)
    return ranked.where(f"{rank_column} <= {limit}").withColumn(
        rank_column, expr(f"int({rank_column})")
    )


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """Forward as-of join: add `event_time`, the earliest event with the row's key at or after `row_time`, or null.

    Rows and events are merged per key and day, and each day is seeded with the first event from any later day.
    Keys and timestamps must not be null.
    """
    timeline = (
        df.withColumn("_time", col(row_time))
        .unionByName(
            events.selectExpr(key, f"{event_time} AS _time", event_time).distinct(),
            allowMissingColumns=True,
        )
        .withColumn("_day", epoch_day("_time"))
    )
    later_days = (
        Window.partitionBy(key)
        .orderBy(desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_events = (
        timeline.groupBy(key, "_day")
        .agg(
            F.min(event_time).alias("_first"),
            expr(f"bool_or({event_time} IS NULL) AS _has_rows"),
        )
        .withColumn(event_time, F.min("_first").over(later_days))
        .where(f"_has_rows AND {event_time} IS NOT NULL")
        .selectExpr(key, "_day", f"{event_time} AS _time", event_time)
    )
    at_or_after = (
        Window.partitionBy(key, "_day")
        .orderBy(desc("_time"), desc_nulls_last(event_time))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(seed_events, allowMissingColumns=True)
        .withColumn(event_time, F.min(event_time).over(at_or_after))
        .where(f"{row_time} IS NOT NULL")
        .select(*df.columns, event_time)
    )
