"""Dashboard summaries, time series and headline metrics, citywide and by area."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import headlines, series, summaries
from curbline.functions.calendar import month_name
from curbline.jobs.dashboard import publish
from curbline.plans.inputs import (
    fact_rows,
    load_monthly_series,
    resolve_output_folder,
    load_yearly_counts,
)
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.exports import export_table
from curbline.sources.scratch import materialize
from curbline.sources.tables import read_table


def segment_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return incident counts, arrest counts, attributes and arrest rates per street segment."""
    return summaries.segment_summary(fact_rows(spark, data_dir, settings), settings)


def segment_month_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return counts, attributes and arrest rates per street segment and month."""
    return summaries.segment_month_summary(
        fact_rows(spark, data_dir, settings), settings
    )


def community_street_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return counts and unrounded arrest rates per community and street segment."""
    return summaries.summarize_community_streets(fact_rows(spark, data_dir, settings))


def neighborhood_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each community's totals, boundary and counts of segments with violence, gun possession and arrests."""
    communities = read_table(spark, data_dir, "communities")
    return summaries.summarize_neighborhoods(
        fact_rows(spark, data_dir, settings), communities
    )


def monthly_street_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Export the monthly counts of every street segment as CSV and return them."""
    counts = summaries.compute_monthly_street_counts(
        fact_rows(spark, data_dir, settings), settings
    )
    return export_table(
        counts,
        f"{resolve_output_folder(spark, output)}/monthly_street_counts",
        ["trans_id", "year_month"],
    )


def yearly_street_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Export the yearly counts of every street segment as CSV and return them."""
    counts = load_yearly_counts(spark, data_dir, settings)
    return export_table(
        counts,
        f"{resolve_output_folder(spark, output)}/yearly_street_counts",
        ["trans_id", "year"],
    )


def monthly_total(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the citywide monthly counts, arrests and arrest rates for violence and gun possession."""
    return publish(
        "monthly_total",
        load_monthly_series(spark, data_dir, settings),
        resolve_output_folder(spark, output),
    )


def yearly_total(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the citywide yearly counts, arrests and arrest rates for violence and gun possession."""
    return publish(
        "yearly_total",
        load_monthly_series(spark, data_dir, settings),
        resolve_output_folder(spark, output),
    )


def three_year_averages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the three-year rolling averages of violent arrests, gun arrests and their ratio."""
    return publish(
        "three_yr_avgs",
        load_monthly_series(spark, data_dir, settings),
        resolve_output_folder(spark, output),
    )


def pivot_violent(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the year-by-month pivot table of violent incidents."""
    return publish(
        "vi_co_pivot",
        load_monthly_series(spark, data_dir, settings),
        resolve_output_folder(spark, output),
    )


def pivot_gun_possession(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the year-by-month pivot table of gun-possession incidents."""
    return publish(
        "gp_co_pivot",
        load_monthly_series(spark, data_dir, settings),
        resolve_output_folder(spark, output),
    )


def strict_monthly_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the citywide monthly series using one street per incident and possession-only gun arrests."""
    return load_monthly_series(
        spark, data_dir, replace(settings, ties="first", gun_arrest_basis="possession")
    )


def year_to_date_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the latest partial year with the same period of every prior year."""
    return series.compute_year_to_date_totals(
        fact_rows(spark, data_dir, settings), settings
    )


def month_yoy_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the year-over-year change in citywide monthly totals."""
    yoy_changes = series.compute_year_over_year(
        load_monthly_series(spark, data_dir, settings)
    )
    return yoy_changes.select(
        "month",
        month_name("month").alias("month_name"),
        *yoy_changes.drop("month").columns,
    )


def community_month_yoy_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the year-over-year change in monthly totals per community."""
    return series.compute_year_over_year(
        load_monthly_series(spark, data_dir, settings, ["community"]), ["community"]
    )


def segment_rolling_averages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each segment's yearly ratio of gun to violent arrests, with rolling averages over full years."""
    full_year_counts = series.drop_partial_year(
        materialize(load_yearly_counts(spark, data_dir, settings))
    )
    return series.compute_rolling_arrest_averages(
        full_year_counts,
        "yearly_violent_arrests",
        "yearly_gun_poss_arrests",
        ["trans_id"],
    )


def headline_figures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with gun vs. violent arrests in the latest full year and the violent arrest rate decline."""
    monthly = materialize(load_monthly_series(spark, data_dir, settings))
    return headlines.headline_figures(monthly, settings).drop("end_month")


def headline_captions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Format the headline figures as the three HTML captions shown above the charts."""
    return headlines.headline_captions(
        headline_figures(spark, data_dir, settings), settings
    )


def community_arrest_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the gap and ratio between gun and violent arrests per community for the latest full year."""
    monthly = materialize(load_monthly_series(spark, data_dir, settings, ["community"]))
    return headlines.headline_figures(monthly, settings, ["community"]).select(
        "community", *headlines.GAP_FIGURES
    )


def district_rate_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the decline in each reported district's violent arrest rate since the baseline year."""
    monthly = materialize(load_monthly_series(spark, data_dir, settings, ["district"]))
    figures = headlines.headline_figures(monthly, settings, ["district"]).where(
        "district IS NOT NULL"
    )
    return figures.select(
        "district", "latest_year", "end_month", *headlines.RATE_FIGURES
    )


def community_peak_ratio_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report when gun arrests exceeded violent arrests in each community, and the month the ratio peaked."""
    return headlines.peak_ratio_months(
        load_monthly_series(spark, data_dir, settings, ["community"]), ["community"]
    )
