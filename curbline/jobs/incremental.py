"""Counts over the current incidents, maintained incrementally from the update feed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from curbline.analysis.facts import FactBuilder
from curbline.analysis.offenses import classify_incidents_in_range
from curbline.analysis.summaries import (
    select_countable_facts,
    get_street_count_measures,
)
from curbline.functions.aggregates import sum_measures
from curbline.jobs.incident_store import IncidentStore
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.schemas import INCIDENTS
from curbline.sources.versioned_table import CountTable, VersionedTable

_ROW_COUNT_COLUMN = "counted_rows"
_CLASSIFICATION_COLUMNS = ("date", "primary_type", "description", "arrest", "domestic")


class IncrementalCounts:
    """Grouped sums over a snapshot and all updates applied to it since.

    New and superseded versions are first written as a numbered change set, which is then applied to the incident
    store and to the counts. Every step is atomic and updates are idempotent, so an interruption at any point neither
    loses nor double-counts data. No step reads the counts or rewrites a stored row.

    Args:
        snapshot: The initial incidents. They are read only when `path` is first initialized.
        columns: The incident columns that the counts depend on. No others are stored.
        to_rows: Transforms incidents into the rows to aggregate, preserving their `weight` column.
        key: The grouping columns.
        partition: SQL expression for the integer period that a group is partitioned by.
        measures: Maps each measure's name to the SQL expression for a row's contribution to it.
    """

    def __init__(
        self,
        path: str,
        snapshot: DataFrame,
        columns: Sequence[str],
        to_rows: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
        partition: str,
        measures: Mapping[str, str],
    ) -> None:
        spark = snapshot.sparkSession
        self._to_rows = to_rows
        self._key = key
        self._measures = measures
        self._latest_changes = VersionedTable(
            spark, f"{path}/changes", ["incident_id", "weight"], "0"
        )
        self._store = IncidentStore(spark, f"{path}/incidents", columns)
        self._counts = CountTable(
            spark, f"{path}/counts", key, partition, _ROW_COUNT_COLUMN
        )
        self._store.start_from(snapshot)
        if not self._counts.exists():
            self._counts.overwrite(self._count(snapshot.withColumn("weight", lit(1))))

    def apply(self, updates: DataFrame) -> None:
        self._take_in_changes()
        self._latest_changes.overwrite(
            self._store.changes(updates), self._latest_changes.position + 1
        )
        self._take_in_changes()

    def read(self) -> DataFrame:
        """Return the groups that have at least one row, even if all their measures are 0."""
        return self._counts.read().drop(_ROW_COUNT_COLUMN)

    def compact(self, min_patches: int = 1) -> None:
        self._store.table.compact(min_patches)
        self._counts.compact(min_patches)

    def _take_in_changes(self) -> None:
        change_set_id = self._latest_changes.position
        if self._store.table.position < change_set_id:
            self._store.table.merge(
                self._latest_changes.read().where("weight = 1"), change_set_id
            )
        if self._counts.position < change_set_id:
            self._counts.add(
                self._count(self._latest_changes.read().where("NOT withdrawn")),
                change_set_id,
            )

    def _count(self, changes: DataFrame) -> DataFrame:
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in INCIDENTS
            if field.name not in changes.columns
        }
        weighted_measures = {
            name: f"weight * ({expr})"
            for name, expr in {**self._measures, _ROW_COUNT_COLUMN: "1"}.items()
        }
        return (
            self._to_rows(changes.withColumns(missing_columns))
            .groupBy(*self._key)
            .agg(*sum_measures(weighted_measures))
        )


def create_street_month_counts(
    path: str, snapshot: DataFrame, builder: FactBuilder
) -> IncrementalCounts:
    """Create an incremental `compute_monthly_street_counts` that rematches only updated incidents to streets."""
    return IncrementalCounts(
        path,
        snapshot,
        columns=[
            *_CLASSIFICATION_COLUMNS,
            "case_number",
            "community_area",
            "longitude",
            "latitude",
        ],
        to_rows=lambda incidents: select_countable_facts(
            builder.build(incidents, keep=["weight"])
        ),
        key=["trans_id", "year_month", "year"],
        partition="int(replace(year_month, '-'))",
        measures=get_street_count_measures("monthly", builder.settings),
    )


def create_district_year_counts(
    path: str, snapshot: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> IncrementalCounts:
    """Create incident, violence, gun possession and violent arrest counts per reported district and year.

    Incidents without a location are included.
    """
    return IncrementalCounts(
        path,
        snapshot,
        columns=[*_CLASSIFICATION_COLUMNS, "district"],
        to_rows=lambda incidents: classify_incidents_in_range(
            incidents, settings
        ).where("district IS NOT NULL"),
        key=["district", "year"],
        partition="year",
        measures={
            "incident_count": "1",
            "violent_count": "is_violent",
            "gun_poss_count": "gun_possession",
            "violent_arrests": "is_violent * is_arrest",
        },
    )
