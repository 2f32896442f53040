"""Change data capture for incidents: apply corrections, late reports and withdrawals to snapshots and published totals.

An incident's versions are its snapshot row and its updates. The version with the latest `updated_on` is current. Ties
favour updates over the snapshot row, then the highest `update_id`. If that version is withdrawn, the incident is
treated as deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from curbline.analysis.facts import FactBuilder, filter_segment_facts
from curbline.analysis.series import get_total_measures
from curbline.operators.joins import anti_join_keys
from curbline.operators.ordering import with_row_number
from curbline.operators.versions import compute_changelog
from curbline.sources.schemas import INCIDENTS
from curbline.sources.scratch import materialize, materialize_with_metrics

VERSION_ORDER = ("updated_on", "update_id")
VERSION_KEY = ("incident_id", *VERSION_ORDER)


def snapshot_to_versions(incidents: DataFrame) -> DataFrame:
    """Convert snapshot rows to the update schema."""
    return incidents.selectExpr(
        "CAST(NULL AS BIGINT) AS update_id", "false AS withdrawn", *INCIDENTS.names
    )


def compute_incident_changes(
    known_versions: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the changelog for the updates: `weight` is 1 for newly current versions and -1 for superseded ones."""
    return compute_changelog(known_versions, updates, "incident_id", VERSION_ORDER)


def apply_snapshot_updates(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the snapshot. The snapshot is scanned, but only rows that may be replaced are shuffled."""
    known_versions = snapshot_to_versions(incidents).select(*VERSION_KEY)
    latest_updates, metrics = materialize_with_metrics(
        compute_incident_changes(known_versions, updates).where("weight = 1")
    )
    unchanged = anti_join_keys(
        incidents, latest_updates.select("incident_id"), metrics["rows"]
    )
    return unchanged.unionByName(
        latest_updates.where("NOT withdrawn").select(incidents.columns)
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the incidents added, removed or changed between any two snapshots, ignoring `updated_on`."""
    compared_columns = [
        name for name in old.columns if name not in ("incident_id", "updated_on")
    ]
    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in compared_columns
    )
    return (
        old.selectExpr("incident_id", "struct(*) AS old")
        .join(new.selectExpr("incident_id", "struct(*) AS new"), "incident_id", "full")
        .selectExpr(
            "incident_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
            f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
            "year(old.date) AS old_year",
            "year(new.date) AS new_year",
        )
        .where("NOT changed_columns <=> ''")
    )


def compute_total_revisions(
    incidents: DataFrame, updates: DataFrame, builder: FactBuilder
) -> DataFrame:
    """Return the citywide monthly totals changed by the updates, with their old and new values.

    The snapshot and the signed changelog are unioned so that street matching runs only once.
    """
    changes = materialize(
        compute_incident_changes(snapshot_to_versions(incidents), updates).where(
            "NOT withdrawn"
        )
    )
    weighted_incidents = incidents.withColumn("weight", lit(0)).unionByName(
        changes.select(*incidents.columns, "weight")
    )
    measures_sql = ", ".join(
        f"struct('{name}' AS measure, sum(IF(weight = 0, {expr}, 0)) AS old_value, sum(weight * {expr}) AS revision)"
        for name, expr in get_total_measures(builder.settings).items()
    )
    return (
        filter_segment_facts(builder.build(weighted_incidents, keep=["weight"]))
        .groupBy("year_month")
        .agg(
            F.expr(f"array({measures_sql}) AS measures"),
            F.expr("bool_and(weight != 0) AS new_month"),
        )
        .selectExpr("*", "inline(measures)")
        .where("revision != 0")
        .selectExpr(
            "year_month",
            "measure",
            "old_value",
            "old_value + revision AS new_value",
            "revision",
            "new_month",
        )
    )


def build_initial_history(incidents: DataFrame) -> DataFrame:
    """Return the equivalent of `build_version_history` for a snapshot with no updates, without a shuffle."""
    return snapshot_to_versions(incidents).selectExpr(
        "*",
        "1 AS version_no",
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
        "true AS is_current",
    )


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history by deduplicating and numbering each incident's versions.

    Each version is valid from its `updated_on` until `valid_to`, which is the next version's `updated_on`.
    """
    deduplicated = versions.dropDuplicates(["incident_id", "update_id"])
    numbered = materialize(
        with_row_number(deduplicated, "version_no", VERSION_ORDER, by=["incident_id"])
    )
    end_dates = numbered.selectExpr(
        "incident_id", "version_no - 1 AS version_no", "updated_on AS valid_to"
    )
    return numbered.join(end_dates, ["incident_id", "version_no"], "left").selectExpr(
        *versions.columns,
        "int(version_no) AS version_no",
        "valid_to",
        "valid_to IS NULL AND NOT withdrawn AS is_current",
    )
