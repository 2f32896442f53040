"""Data quality audits of the published figures: dropped, duplicate, late and inconsistent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import arrests, offenses, quality
from curbline.plans.inputs import fact_rows
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.csv_feed import INCIDENT_FEED, read_csv_records
from curbline.sources.tables import read_table, read_tables


def gun_arrest_basis_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the published gun-possession arrest rate (all gun arrests) with the possession-only rate."""
    return quality.compare_gun_arrest_definitions(fact_rows(spark, data_dir, settings))


def offense_rule_change_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the incidents each offense flag would gain and lose per year under the revised rule set."""
    return offenses.compute_rule_change_impact(
        read_table(spark, data_dir, "incidents"), settings.rules.revised(), settings
    )


def tie_inflation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the overcount in each year's totals caused by keeping all nearest-street ties."""
    return quality.compute_tie_overcount(fact_rows(spark, data_dir, settings))


def incident_file_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the ingestion outcomes of all records in each archived incident file."""
    records = read_csv_records(
        read_table(spark, data_dir, "incident_csv"), INCIDENT_FEED
    )
    return quality.audit_incident_files(records, settings)


def incident_drop_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the incidents excluded from the published totals by year and reason."""
    return quality.build_exclusion_funnel(
        *read_tables(spark, data_dir, "incidents", "streets", "communities"), settings
    )


def repeated_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate case numbers, which are counted more than once in the totals."""
    return quality.find_duplicate_case_numbers(read_table(spark, data_dir, "incidents"))


def placeholder_geocodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find likely geocoder fallback coordinates and flag those that are already filtered out."""
    return quality.find_placeholder_geocodes(
        read_table(spark, data_dir, "incidents"), settings
    )


def reporting_delay_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the completeness of each month's counts as late-arriving records are published."""
    return quality.build_reporting_delay_profile(
        read_table(spark, data_dir, "incidents"), settings
    )


def arrest_flag_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose arrest flag is inconsistent with the arrest records."""
    return arrests.reconcile_arrest_flags(
        *read_tables(spark, data_dir, "incidents", "arrests")
    )
