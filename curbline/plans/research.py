"""Research tables on the location, timing and persistence of violence and enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import arrests, effects, offenses, segments, summaries
from curbline.plans.inputs import fact_rows, load_yearly_counts
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize
from curbline.sources.tables import read_table, read_tables


def top_segments_per_community(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each community's top ten street segments by violent incidents, with their share of its total."""
    return segments.get_top_segments(
        materialize(
            summaries.summarize_community_streets(fact_rows(spark, data_dir, settings))
        )
    )


def violence_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the concentration of each year's violent incidents across street segments."""
    streets = read_table(spark, data_dir, "streets")
    return segments.compute_violence_concentration(
        load_yearly_counts(spark, data_dir, settings), streets
    )


def enforcement_violence_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the segment-level overlap between gun-possession arrests and violence, per community and year."""
    return segments.compute_enforcement_violence_overlap(
        fact_rows(spark, data_dir, settings)
    )


def segment_year_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a balanced panel with a row for every segment and year."""
    streets = read_table(spark, data_dir, "streets")
    return segments.build_segment_year_panel(
        load_yearly_counts(spark, data_dir, settings), streets, settings
    )


def persistent_violent_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find segments with violent incidents in at least three consecutive full years."""
    return segments.find_persistent_violent_segments(
        materialize(load_yearly_counts(spark, data_dir, settings))
    )


def offense_flag_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up yearly incident and arrest counts for each offense flag by city, district, beat and ward."""
    return offenses.rollup_offense_flags(
        read_table(spark, data_dir, "incidents"), settings
    )


def hour_weekday_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each district's violent incidents and gun-possession arrests by hour and day of week."""
    return offenses.build_hour_weekday_profile(
        read_table(spark, data_dir, "incidents"), settings
    )


def time_to_arrest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the booking rate and time from incident to booking, by year and offense type."""
    return arrests.time_to_arrest(
        *read_tables(spark, data_dir, "incidents", "arrests"), settings
    )


def monthly_arrest_charges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count monthly bookings by charge."""
    return arrests.count_monthly_arrest_charges(
        read_table(spark, data_dir, "arrests"), settings
    )


def arrest_rate_decomposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose the change in the violent arrest rate into a location and offense mix effect and a rate effect."""
    return effects.decompose_arrest_rate_change(
        fact_rows(spark, data_dir, settings), settings
    )


def violence_after_gun_arrests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare segment violence after a gun-possession arrest with equally violent control segments without one."""
    return effects.compare_violence_after_gun_arrests(
        fact_rows(spark, data_dir, settings)
    )
