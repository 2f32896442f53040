"""Apply corrections, late-arriving reports, withdrawals and street edits, and report the resulting changes."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import changes, series
from curbline.jobs import fact_table
from curbline.jobs.incident_store import IncidentHistory, IncidentStore
from curbline.jobs.incremental import create_street_month_counts
from curbline.jobs.street_matches import StreetMatchStore
from curbline.plans.inputs import create_fact_builder, resolve_output_folder
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.tables import read_tables

AS_OF_DAYS = (date(2021, 3, 15), date(2026, 7, 1), date(2026, 7, 15))


def _read_snapshot_and_updates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "incidents", "incident_updates")


def upsert_incident_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the updates into the incident store, initialized from the snapshot, and return the current table."""
    incidents, updates = _read_snapshot_and_updates(spark, data_dir)
    store = IncidentStore(
        spark, f"{resolve_output_folder(spark, output)}/incident_store"
    )
    store.start_from(incidents)
    store.merge(updates)
    return store.current()


def _build_incident_history(
    spark: SparkSession, data_dir: str, output: str | None
) -> IncidentHistory:
    incidents, updates = _read_snapshot_and_updates(spark, data_dir)
    history = IncidentHistory(
        spark, f"{resolve_output_folder(spark, output)}/incident_history"
    )
    history.start_from(incidents)
    history.record(updates)
    return history


def incident_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every incident version with its validity interval (SCD Type 2) and return the main columns."""
    history = _build_incident_history(spark, data_dir, output)
    return history.versions().select(
        *(
            "incident_id",
            "version_no",
            "update_id",
            "withdrawn",
            "valid_from",
            "valid_to",
            "is_current",
        ),
        *("date", "primary_type", "description", "arrest", "community_area"),
    )


def monthly_total_as_of(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    days: Collection[date] = AS_OF_DAYS,
) -> DataFrame:
    """Write the version history and use it alone to rebuild the monthly series as of the end of each given day."""
    incidents_as_of = _build_incident_history(spark, data_dir, output).at_end_of(days)
    facts = create_fact_builder(spark, data_dir, settings).build(
        incidents_as_of, keep=["as_of_days"]
    )
    return series.compute_monthly_totals(
        facts.selectExpr("*", "explode(as_of_days) AS as_of"), settings, by=["as_of"]
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents added, removed or changed by applying the updates to the snapshot."""
    incidents, updates = _read_snapshot_and_updates(spark, data_dir)
    return changes.diff_snapshots(
        incidents, changes.apply_snapshot_updates(incidents, updates)
    )


def published_total_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the published monthly totals that are revised by the updates."""
    return changes.compute_total_revisions(
        *_read_snapshot_and_updates(spark, data_dir),
        create_fact_builder(spark, data_dir, settings),
    )


def refresh_years(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Write the snapshot's fact table, then rebuild the `years` partitions (default: those the updates change)."""
    incidents, updates = _read_snapshot_and_updates(spark, data_dir)
    builder = create_fact_builder(spark, data_dir, settings)
    path = f"{resolve_output_folder(spark, output)}/facts"
    fact_table.store_facts(builder, incidents, path)

    updated_incidents = changes.apply_snapshot_updates(incidents, updates)
    if years is None:
        years = fact_table.changed_years(incidents, updated_incidents, settings.years)
    fact_table.refresh_years(builder, updated_incidents, path, years)
    return fact_table.read_facts(spark, path).select(
        *(
            "incident_id",
            "street_id",
            "area_id",
            "case_number",
            "date",
            "year",
            "primary_type",
        ),
        *(
            "trans_id",
            "community",
            "is_violent",
            "is_gun",
            "gun_possession",
            "is_arrest",
        ),
    )


def incremental_street_months(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write the snapshot's monthly segment counts, apply the updates incrementally, and return the result."""
    incidents, updates = _read_snapshot_and_updates(spark, data_dir)
    path = f"{resolve_output_folder(spark, output)}/street_months"
    counts = create_street_month_counts(
        path, incidents, create_fact_builder(spark, data_dir, settings)
    )
    counts.apply(updates)
    return counts.read()


def rematch_after_street_edits(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write the street matches, apply the street layer edits, and return the matches that changed."""
    incidents, streets, edits = read_tables(
        spark, data_dir, "incidents", "streets", "street_edits"
    )
    match_store = StreetMatchStore(
        spark, f"{resolve_output_folder(spark, output)}/street_matches", settings
    )
    match_store.start_from(incidents, streets)
    return match_store.apply_edits(edits, incidents)
