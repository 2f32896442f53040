"""Daily exposure of each street to recent violence on the same street and on adjacent streets.

A *channel* is a range of lags in days since earlier incidents, on either the same street or adjacent ones. Each
incident contributes one unit of exposure per channel, spread evenly over the channel's days and streets. All tables
here have one row per street (or junction) and day, so even the busiest street adds only a few thousand rows to a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, expr, lit

from curbline.sources.scratch import materialize

# The inclusive range of days after an incident that each channel covers.
LAG_RANGES = ((1, 3), (4, 10), (11, 28))
CHANNELS = tuple(
    f"{scope}_days_{min_lag}_to_{max_lag}"
    for scope in ("same_street", "touching")
    for min_lag, max_lag in LAG_RANGES
)
STREET_DAY_KEY = ["street_id", "day"]


def with_exposure(street_days: DataFrame, junction_members: DataFrame) -> DataFrame:
    """Add per-channel `exposure` and `linked` (has an adjacent street) to each street-day with `copies` incidents.

    `junction_members` comes from `find_junction_members`. Exposure is aggregated by junction to avoid exploding busy
    junctions into street pairs: it is split across a street's junctions, then across the other streets at each one.
    """
    same_street = materialize(
        street_days.withColumn("own", _lagged_daily_means("copies", by="street_id"))
    )
    share_sql = "1 / (count(*) OVER (PARTITION BY street_id) * (degree - 1))"
    street_junctions = same_street.join(
        junction_members.selectExpr("street_id", "junction", f"{share_sql} AS share"),
        "street_id",
    )
    junction_exposure = (
        street_junctions.groupBy("junction", "day")
        .agg(expr("sum(copies * share) AS amount"))
        .withColumn("passing", _lagged_daily_means("amount", by="junction"))
    )
    # Round off floating-point error so the result is exactly zero when a street is a junction's only contributor.
    adjacent_sums = [
        expr(f"round(sum(passing[{i}] - share * own[{i}]), 9)")
        for i in range(len(LAG_RANGES))
    ]
    adjacent = (
        street_junctions.join(junction_exposure, ["junction", "day"])
        .groupBy(STREET_DAY_KEY)
        .agg(array(*adjacent_sums).alias("near"))
    )
    return same_street.join(adjacent, STREET_DAY_KEY, "left").selectExpr(
        *street_days.columns,
        "near IS NOT NULL AS linked",
        f"concat(own, coalesce(near, array_repeat(0D, {len(LAG_RANGES)}))) AS exposure",
    )


def total_exposure_sql(last_day: int) -> str:
    """Build a SQL aggregate over `with_exposure` rows for the total exposure generated per channel up to `last_day`."""
    totals = []
    for incident_count in ("copies", "IF(linked, copies, 0)"):
        for min_lag, max_lag in LAG_RANGES:
            observed_days = (
                f"greatest(0, least({max_lag}, {last_day} - day) - {min_lag} + 1)"
            )
            totals.append(
                f"coalesce(sum({incident_count} * {observed_days}), 0) / {max_lag - min_lag + 1}"
            )
    return f"array({', '.join(totals)})"


def with_seasonal_factor(
    street_days: DataFrame, first_day: int, last_day: int, total_incidents: int
) -> DataFrame:
    """Add `season`: the month's network-wide daily incident rate divided by the overall daily mean."""
    observed_days = f"least(unix_date(last_day(month)), {last_day}) - greatest(unix_date(month), {first_day}) + 1"
    with_month = street_days.withColumn(
        "month", expr("trunc(date_from_unix_date(day), 'month')")
    )
    season = expr(
        f"sum(copies) / ({observed_days}) * {last_day - first_day + 1} / {total_incidents} AS season"
    )
    # There is one row per calendar month, which bounds the broadcast size.
    return with_month.join(
        broadcast(with_month.groupBy("month").agg(season)), "month"
    ).drop("month")


def _lagged_daily_means(value_col: str, by: str) -> Column:
    """Return an array with the trailing daily mean of `value_col` for each lag range, partitioned by `by`."""
    window = Window.partitionBy(by).orderBy("day")
    means = (
        coalesce(F.sum(value_col).over(window.rangeBetween(-max_lag, -min_lag)), lit(0))
        / (max_lag - min_lag + 1)
        for min_lag, max_lag in LAG_RANGES
    )
    return array(*means)
