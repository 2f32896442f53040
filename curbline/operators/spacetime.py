"""Count the events near each event in space and time without enumerating event pairs.

Three optimizations avoid quadratic cost at hotspots:

1. The search runs once per site and day, against events pre-aggregated into buckets by grid cell and day.
2. A bucket whose bounding box is entirely within the radius is counted in full. Only buckets that straddle the
   radius are subdivided.
3. Days entirely inside the time window are counted in full. For the three boundary days, events and query rows
   are merged by time of day and the counts are taken from running sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from curbline.functions import planar
from curbline.functions.calendar import epoch_day, micros_since_midnight
from curbline.sources.scratch import materialize, materialize_with_metrics

_SITE_DAY_KEY = ["x", "y", "day"]
_BUCKET_KEY = ["cell_m", "cell_x", "cell_y", "bundle_day"]

# Once no partially covered bucket exceeds this many sites, split directly into single sites (encoded as cell size 0).
_MAX_SPARSE_CELL_SITES = 16
_SINGLE_SITE_CELL_M = 0.0
_MIN_CELL_M = 1e-6


def count_nearby_events(events: DataFrame, radius_m: float, days: int) -> DataFrame:
    """Count the events near each distinct (`x`, `y`, `date`) row, where each row represents `copies` events.

    Adds `followers` and `forerunners`, the counts of strictly later and strictly earlier events at most `radius_m`
    and `days` wall-clock days away, and `next_date`, the timestamp of the first such later event or null.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    events = materialize(
        events.withColumns(
            {"day": epoch_day("date"), "clock": micros_since_midnight("date")}
        )
    )
    buckets_in_range, cell_sizes = _find_buckets_in_range(events, radius_m, days)
    buckets_in_range = buckets_in_range.withColumn("lag", expr("bundle_day - day"))

    is_boundary_day = expr(f"abs(lag) IN (0, {days})")
    boundary_day_counts = _count_boundary_day_events(
        buckets_in_range.where(is_boundary_day), events, cell_sizes
    )
    full_day_counts = (
        buckets_in_range.where(~is_boundary_day)
        .groupBy(_SITE_DAY_KEY)
        .agg(
            expr("sum(IF(lag > 0, events, 0)) AS on_later_days"),
            expr("sum(IF(lag < 0, events, 0)) AS on_earlier_days"),
            expr("min(IF(lag > 0, first_date, NULL)) AS first_on_later_days"),
        )
    )
    return boundary_day_counts.join(full_day_counts, _SITE_DAY_KEY, "left").selectExpr(
        *("x", "y", "date", "copies"),
        "followers + coalesce(on_later_days, 0) AS followers",
        "forerunners + coalesce(on_earlier_days, 0) AS forerunners",
        "least(next_date, first_on_later_days) AS next_date",
    )


def _cell_columns(x: str, y: str, cell_m: float) -> list[Column]:
    """Return the `cell_m`, `cell_x` and `cell_y` columns that identify a position's grid cell."""
    cell_x, cell_y = (
        planar.cell_index(axis, cell_m).cast("double") if cell_m else col(axis)
        for axis in (x, y)
    )
    return [
        lit(float(cell_m)).alias("cell_m"),
        cell_x.alias("cell_x"),
        cell_y.alias("cell_y"),
    ]


def _aggregate_buckets(events: DataFrame, cell_m: float) -> DataFrame:
    return (
        events.groupBy(_SITE_DAY_KEY)
        .agg(F.sum("copies").alias("events"), F.min("date").alias("first_date"))
        .groupBy(*_cell_columns("x", "y", cell_m), col("day").alias("bundle_day"))
        .agg(
            *planar.bounding_box("x", "y", "x", "y"),
            count("*").alias("sites"),
            F.sum("events").alias("events"),
            F.min("first_date").alias("first_date"),
        )
    )


def _find_buckets_in_range(
    events: DataFrame, radius_m: float, days: int
) -> tuple[DataFrame, list[float]]:
    """Join each site and day to buckets covering every event in range exactly once; also return the cell sizes used."""
    cell_m = 2 * radius_m
    search_radius_m = radius_m + planar.SEARCH_TOLERANCE_M
    period_days = 2 * days
    coarsest_buckets = _aggregate_buckets(events, cell_m).withColumn(
        "period", planar.cell_index("bundle_day", period_days)
    )
    candidates = (
        events.select(_SITE_DAY_KEY)
        .distinct()
        .withColumn(
            "cell_x", planar.explode_cell_range("x", "x", cell_m, search_radius_m)
        )
        .withColumn(
            "cell_y", planar.explode_cell_range("y", "y", cell_m, search_radius_m)
        )
        .withColumn(
            "period", planar.explode_cell_range("day", "day", period_days, days)
        )
        .withColumns(
            {"cell_x": expr("double(cell_x)"), "cell_y": expr("double(cell_y)")}
        )
        .join(coarsest_buckets, ["cell_x", "cell_y", "period"])
        .where(f"abs(bundle_day - day) <= {days}")
    )
    buckets_in_range, cell_sizes = [], []
    while True:
        overlapping, metrics = materialize_with_metrics(
            candidates.where(planar.distance_to_box() <= radius_m)
            .withColumn("whole", planar.max_distance_to_box() <= radius_m)
            .select(
                *_SITE_DAY_KEY, *_BUCKET_KEY, "events", "first_date", "sites", "whole"
            ),
            sites="max(IF(whole, 0, sites))",
        )
        buckets_in_range.append(overlapping.where("whole").drop("sites", "whole"))
        cell_sizes.append(cell_m)
        if not metrics["sites"]:
            return reduce(DataFrame.union, buckets_in_range), cell_sizes

        parent_key = struct(*_cell_columns("x_min", "y_min", cell_m), "bundle_day")
        cell_m = (
            cell_m / 4
            if metrics["sites"] > _MAX_SPARSE_CELL_SITES and cell_m > _MIN_CELL_M
            else _SINGLE_SITE_CELL_M
        )
        to_split = overlapping.where("NOT whole").select(
            *_SITE_DAY_KEY, struct(*_BUCKET_KEY).alias("parent")
        )
        candidates = to_split.join(
            _aggregate_buckets(events, cell_m).withColumn("parent", parent_key),
            "parent",
        )


def _count_boundary_day_events(
    buckets_in_range: DataFrame, events: DataFrame, cell_sizes: Sequence[float]
) -> DataFrame:
    """For each event, count the events in buckets on the same day and on the first and last day of its time window.

    On all three days, the cutoff is the event's own time of day.
    """
    cells = inline(
        array(*(struct(*_cell_columns("x", "y", cell_m)) for cell_m in cell_sizes))
    )
    bucketed_events = events.select("*", cells).selectExpr(
        *("cell_m", "cell_x", "cell_y"),
        "day AS bundle_day",
        "clock",
        "copies AS weight",
        "date AS event_date",
    )
    query_rows = buckets_in_range.join(events, _SITE_DAY_KEY).withColumn(
        "weight", lit(0)
    )

    latest_first = Window.partitionBy(_BUCKET_KEY).orderBy(desc("clock"))
    strictly_later = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    running_aggregates = {
        "not_earlier": F.sum("weight").over(latest_first),
        "later": coalesce(F.sum("weight").over(strictly_later), lit(0)),
        "first_later": F.min("event_date").over(strictly_later),
    }
    later_count = (
        "CASE WHEN lag = 0 THEN later WHEN lag > 0 THEN events - later ELSE 0 END"
    )
    earlier_count = "CASE WHEN lag = 0 THEN events - not_earlier WHEN lag < 0 THEN not_earlier ELSE 0 END"
    next_event_date = "CASE WHEN lag = 0 THEN first_later WHEN lag > 0 AND events > later THEN first_date END"
    return (
        query_rows.unionByName(bucketed_events, allowMissingColumns=True)
        .withColumns(running_aggregates)
        .where("weight = 0")
        .groupBy(*_SITE_DAY_KEY, "date", "copies")
        .agg(
            expr(f"sum({later_count}) AS followers"),
            expr(f"sum({earlier_count}) AS forerunners"),
            expr(f"min({next_event_date}) AS next_date"),
        )
    )
