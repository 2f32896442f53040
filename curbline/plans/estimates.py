"""Approximate and statistical queries: sketches, confidence intervals and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import sketches
from curbline.models import (
    arrest_likelihood,
    contagion,
    forecast,
    intervals,
    segment_risk,
    trajectories,
)
from curbline.plans.inputs import (
    fact_rows,
    resolve_output_folder,
    load_street_layer,
    load_yearly_counts,
)
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.tables import read_table, read_tables, write_table


def approx_distinct_cases(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write a case sketch per district and year, then use them to estimate distinct cases at every rollup level."""
    case_sketches = sketches.build_case_sketches(
        read_table(spark, data_dir, "incidents"), settings
    )
    return sketches.estimate_distinct_cases(
        write_table(
            case_sketches, f"{resolve_output_folder(spark, output)}/case_sketches"
        )
    )


def approx_match_distance_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate quantiles of the distance from incidents to their nearest street, per district."""
    return sketches.estimate_match_distance_quantiles(
        *read_tables(spark, data_dir, "incidents", "streets"), settings
    )


def approx_busiest_blocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find blocks that account for approximately 2% or more of their district's incidents."""
    return sketches.find_frequent_blocks(
        read_table(spark, data_dir, "incidents"), settings
    )


def arrest_rate_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate confidence intervals for the yearly violent arrest rate by resampling whole street segments."""
    return intervals.arrest_rate_intervals(
        load_yearly_counts(spark, data_dir, settings)
    )


def arrest_likelihood_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Predict the arrest probability of each incident in the last three years, training on prior years."""
    model_dir = f"{resolve_output_folder(spark, output)}/arrest_likelihood"
    return arrest_likelihood.fit_arrest_likelihood(
        read_table(spark, data_dir, "incidents"), model_dir, settings
    ).scores


def district_violence_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Return forecast and actual monthly violence per district for the last full year, training on prior years."""
    model_dir = f"{resolve_output_folder(spark, output)}/violence_forecast"
    return forecast.district_violence_forecast(
        read_table(spark, data_dir, "incidents"), model_dir, settings
    ).scores


def segment_risk_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Rank all segments by predicted violence in the last full year, based on their history."""
    counts = load_yearly_counts(spark, data_dir, settings)
    streets = load_street_layer(spark, data_dir)
    return segment_risk.segment_risk(
        counts,
        streets,
        f"{resolve_output_folder(spark, output)}/segment_risk",
        settings,
    ).scores


def segment_trajectory_groups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Cluster segments into five groups by their crime trajectories over full years."""
    model_dir = f"{resolve_output_folder(spark, output)}/trajectories"
    return trajectories.trajectory_groups(
        load_yearly_counts(spark, data_dir, settings), model_dir, settings
    ).scores


def self_exciting_risk_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Attribute each violent incident to its street's background risk or to contagion from recent nearby incidents."""
    facts = fact_rows(spark, data_dir, settings)
    streets = load_street_layer(spark, data_dir)
    return contagion.attribute_violence(
        facts, streets, f"{resolve_output_folder(spark, output)}/contagion", settings
    ).scores
