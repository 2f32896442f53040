"""Forecast next year's monthly violent incidents per district as the district's level times citywide seasonality.

Monthly district counts are too small to estimate seasonality, so it is pooled across districts. The level is an
exponentially weighted mean of the district's yearly counts, using the decay with the lowest backtest error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, posexplode

from curbline.analysis.offenses import classify_incidents_in_range
from curbline.functions.literals import sql_double
from curbline.models.report import FitResult, report_metrics
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize, materialize_with_metrics

# Candidate decay factors: each year's weight relative to the following year's.
DECAY_CANDIDATES = (1.0, 0.85, 0.7, 0.5, 0.3)
_MONTHS = range(1, 13)


def _weighted_mean_sql(yearly_counts: str, decay: float) -> str:
    """Build SQL for the exponentially weighted mean of an array of yearly counts, ordered oldest first."""
    decay_sql = sql_double(decay)
    return f"aggregate({yearly_counts}, 0D, (s, n) -> {decay_sql} * s + n) / aggregate({yearly_counts}, 0D, (s, n) -> {decay_sql} * s + 1)"


def _backtest_error(decay: float) -> Column:
    """Sum the absolute errors of one-step-ahead forecasts for every year of `history` after the first."""
    abs_errors = f"transform(history, (actual, i) -> IF(i = 0, 0D, abs(actual - {_weighted_mean_sql('slice(history, 1, i)', decay)})))"
    return expr(
        f"sum(CAST(aggregate({abs_errors}, 0D, (total, miss) -> total + miss) AS DECIMAL(24, 4)))"
    )


def _compute_seasonal_shares(monthly_counts: DataFrame) -> list[float]:
    """Return each calendar month's share of citywide violent incidents, with add-one smoothing to avoid zeros."""
    counts = dict(monthly_counts.groupBy("month").agg(F.sum("violent")).collect())
    smoothed = [counts.get(month, 0) + 1 for month in _MONTHS]
    return [count / sum(smoothed) for count in smoothed]


def _build_district_series(
    monthly_counts: DataFrame, first_year: int, target_year: int
) -> DataFrame:
    """Build the yearly `history` and monthly `actual` and `last_year` arrays per district seen before `target_year`."""

    def sum_by_condition(conditions: Iterable[str]) -> Column:
        return array(
            *(expr(f"sum(IF({condition}, violent, 0))") for condition in conditions)
        )

    return (
        monthly_counts.groupBy("district")
        .agg(
            F.min("year").alias("first_seen"),
            sum_by_condition(
                f"year = {year}" for year in range(first_year, target_year)
            ).alias("history"),
            sum_by_condition(
                f"year = {target_year} AND month = {month}" for month in _MONTHS
            ).alias("actual"),
            sum_by_condition(
                f"year = {target_year - 1} AND month = {month}" for month in _MONTHS
            ).alias("last_year"),
        )
        .where(f"first_seen < {target_year}")
    )


def district_violence_forecast(
    incidents: DataFrame, output: str, settings: Settings = DEFAULT_SETTINGS
) -> FitResult:
    """Forecast the last full year of the range from the preceding years, and evaluate against the actual counts."""
    target_year = settings.years.last - 1
    if target_year <= settings.years.first:
        raise ValueError("a forecast needs a range of at least three years")
    monthly_counts = materialize(
        classify_incidents_in_range(incidents, settings)
        .where(f"district IS NOT NULL AND year <= {target_year}")
        .groupBy("district", "year", F.month("date").alias("month"))
        .agg(F.sum("is_violent").alias("violent"))
    )
    districts = _build_district_series(
        monthly_counts, settings.years.first, target_year
    )
    errors = dict(
        zip(
            DECAY_CANDIDATES,
            districts.agg(*map(_backtest_error, DECAY_CANDIDATES)).first(),
        )
    )
    decay = min(DECAY_CANDIDATES, key=lambda candidate: errors[candidate] or 0)

    seasonal_shares = lit(
        _compute_seasonal_shares(monthly_counts.where(f"year < {target_year}"))
    )
    forecasts, metrics = materialize_with_metrics(
        districts.select(
            "*", posexplode(seasonal_shares).alias("i", "share")
        ).selectExpr(
            "district",
            f"concat('{target_year:04d}-', lpad(string(i + 1), 2, '0')) AS year_month",
            "actual[i] AS actual_count",
            "last_year[i] AS last_year_count",
            f"share * {_weighted_mean_sql('history', decay)} AS forecast",
        ),
        forecast_error="avg(abs(forecast - actual_count))",
        last_year_error="avg(abs(last_year_count - actual_count))",
    )
    return report_metrics(forecasts, output, decay=decay, **metrics)
