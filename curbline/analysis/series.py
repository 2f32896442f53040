"""Monthly and yearly time series of violence and gun possession, citywide or per group.

`by` names the grouping columns. Without it, windows are unpartitioned, which is safe here because the table
then has only one row per calendar period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide, when

from curbline.analysis.facts import filter_segment_facts
from curbline.functions.aggregates import sum_measures, sum_columns
from curbline.functions.calendar import MONTH_NAMES, month_name, month_of
from curbline.functions.rates import (
    is_finite,
    percent_rate,
    divide_counts,
    round_scaled,
)
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.exports import ORDINAL

TOTAL_COLUMNS = (
    "total_violent_count",
    "total_gun_poss_count",
    "total_violent_arrests",
    "total_gun_poss_arrests",
)
ROLLING_WINDOW_ROWS = 3


def get_total_measures(settings: Settings = DEFAULT_SETTINGS) -> dict[str, str]:
    """Map each of the four published totals to the fact column it sums."""
    return dict(
        zip(
            TOTAL_COLUMNS,
            (
                "is_violent",
                "gun_possession",
                "violent_arrests",
                settings.gun_arrest_column,
            ),
        )
    )


def with_arrest_rates(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "vi_ar": percent_rate("total_violent_arrests", "total_violent_count"),
            "gp_ar": percent_rate("total_gun_poss_arrests", "total_gun_poss_count"),
        }
    )


def compute_monthly_totals(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the four totals and two arrest rates for each month that has a fact row on a segment."""
    return with_arrest_rates(
        filter_segment_facts(facts)
        .groupBy(*by, "year_month", "year")
        .agg(*sum_measures(get_total_measures(settings)))
    )


def compute_yearly_totals(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of `compute_monthly_totals` by year, including the partial last year."""
    return with_arrest_rates(
        monthly.groupBy(*by, "year").agg(*sum_columns(TOTAL_COLUMNS))
    )


def compute_year_to_date_totals(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each year's citywide totals from January 1 to `through`, the `MM-dd` of the latest date in the data."""
    return with_arrest_rates(
        filter_segment_facts(facts)
        .groupBy("year", expr("right(string(CAST(date AS DATE)), 5) AS day"))
        .agg(*sum_measures(get_total_measures(settings)))
        .withColumn("through", expr("max_by(day, struct(year, day)) OVER ()"))
        .groupBy("year", "through")
        .agg(
            *sum_measures(
                {name: f"IF(day <= through, {name}, 0)" for name in TOTAL_COLUMNS}
            )
        )
    )


def with_ordinal(series: DataFrame, period_column: str) -> DataFrame:
    """Prepend `ordinal`, a zero-based row number ordered by `period_column`, to a citywide series."""
    return series.selectExpr(
        f"row_number() OVER (ORDER BY {period_column}) - 1L AS {ORDINAL}", "*"
    )


def drop_partial_year(series: DataFrame) -> DataFrame:
    """Drop the latest year in the whole table, which is assumed to be incomplete. Reads `series` twice."""
    return series.where(col("year") < series.select(F.max("year")).scalar())


def compute_rolling_arrest_averages(
    yearly: DataFrame, violent_column: str, gun_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each year's violent and gun arrests, their ratio, and three-row rolling averages of all three.

    The window is row-based, so it skips missing years. The ratio average is taken over the rounded ratios. An
    average is null unless its window has three finite values.
    """
    rolling_window = (
        Window.partitionBy(*by)
        .orderBy("year")
        .rowsBetween(1 - ROLLING_WINDOW_ROWS, Window.currentRow)
    )

    def rolling_mean(name: str) -> Column:
        value = when(is_finite(col(name)), col(name))
        return when(
            count(value).over(rolling_window) == ROLLING_WINDOW_ROWS,
            round_scaled(avg(value).over(rolling_window), 2),
        )

    return (
        yearly.selectExpr(
            *by,
            "year",
            f"{violent_column} AS total_vi_arrs",
            f"{gun_column} AS total_gp_arrs",
        )
        .withColumn(
            "gp_to_vi_ratio",
            round_scaled(divide_counts("total_gp_arrs", "total_vi_arrs"), 2),
        )
        .withColumns(
            {
                "violent_arrests_3yr_avg": rolling_mean("total_vi_arrs"),
                "gun_arrests_3yr_avg": rolling_mean("total_gp_arrs"),
                "ratio_3yr_avg": rolling_mean("gp_to_vi_ratio"),
            }
        )
    )


def compute_three_year_averages(monthly: DataFrame) -> DataFrame:
    """Compute citywide rolling averages over full years, starting at the first complete window (ordinal 2)."""
    full_years = (
        compute_yearly_totals(monthly)
        .withColumn("last_year", expr("max(year) OVER ()"))
        .where("year < last_year")
    )
    rolling_averages = compute_rolling_arrest_averages(
        full_years, "total_violent_arrests", "total_gun_poss_arrests"
    )
    return with_ordinal(rolling_averages, "year").where(
        f"{ORDINAL} >= {ROLLING_WINDOW_ROWS - 1}"
    )


def pivot_by_month(
    monthly: DataFrame, measure: str, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot `measure` to one row per year with columns Jan to Dec; null for missing months."""
    with_month_names = monthly.withColumn("month", month_of("year_month")).withColumn(
        "month_name", month_name("month")
    )
    return (
        with_month_names.groupBy(*by, "year")
        .pivot("month_name", list(MONTH_NAMES))
        .sum(measure)
    )


def compute_year_over_year(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare each month with the same month of the previous calendar year; null where that month is missing.

    Counts get a difference and a percent change, which is null if the previous count is 0. Rates get a difference
    in percentage points, which is null unless both rates are finite.
    """
    previous_year_window = (
        Window.partitionBy(*by, "month").orderBy("year").rangeBetween(-1, -1)
    )
    changes = {}
    for name in ("violent_count", "gun_poss_count"):
        current = col(f"total_{name}")
        previous = F.max(f"total_{name}").over(previous_year_window)
        changes[f"{name}_yoy_change"] = current - previous
        changes[f"{name}_yoy_pct"] = (try_divide(current, previous) - 1) * 100
    for name in ("vi_ar", "gp_ar"):
        change = col(name) - F.max(name).over(previous_year_window)
        changes[f"{name}_yoy_change"] = when(is_finite(change), change)
    months = monthly.select(
        *by,
        "year",
        month_of("year_month").alias("month"),
        *TOTAL_COLUMNS,
        "vi_ar",
        "gp_ar",
    )
    return months.withColumns(changes)
