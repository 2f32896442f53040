"""Current-state and full-history incident tables that support corrections, late-arriving reports and withdrawals.

Both are partitioned by id range. An update batch reads only the affected partitions and writes only the changed
versions, regardless of how many years they span.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbline.analysis.changes import (
    VERSION_KEY,
    snapshot_to_versions,
    build_initial_history,
    compute_incident_changes,
    build_version_history,
)
from curbline.operators.joins import get_rows_per_task
from curbline.sources.schemas import INCIDENT_UPDATES, INCIDENTS
from curbline.sources.scratch import materialize
from curbline.sources.versioned_table import VersionedTable


class _IdRangePartitionedTable:
    """A table of incident versions, initialized from a snapshot and partitioned by id range."""

    _key: Sequence[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self.table = VersionedTable(spark, path, self._key, partition="0")

    def compact(self) -> None:
        """Compact all updates into their partitions. Query results are unchanged, so it can run at any idle time."""
        self.table.compact()

    def _start_from(self, versions: DataFrame) -> None:
        if self.table.exists():
            return
        spark = versions.sparkSession
        row_count, min_id, max_id = versions.selectExpr(
            "count(*)", "min(incident_id)", "max(incident_id)"
        ).first()
        num_ranges = max(math.ceil(row_count / get_rows_per_task(spark)), 1)
        range_width = min(
            max(
                ((max_id or 0) - (min_id or 0)) // num_ranges + 1,
                get_rows_per_task(spark),
            ),
            2**62,
        )
        # Future ids go to new partitions. The modulo caps the partition count regardless of which ids arrive.
        self.table = VersionedTable(
            spark,
            self._path,
            self._key,
            f"pmod(incident_id DIV {range_width}L, {64 * num_ranges})",
        )
        self.table.overwrite(versions)


class IncidentStore(_IdRangePartitionedTable):
    """The latest version of every incident, with all columns or only the `columns` that a job needs.

    A withdrawal is stored as a tombstone, so that an older, late-arriving update cannot restore the incident.
    """

    _key = ("incident_id",)

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = INCIDENTS.names
    ) -> None:
        super().__init__(spark, path)
        self._columns = list(columns)
        self._stored_columns = list(
            dict.fromkeys([*VERSION_KEY, "withdrawn", *columns])
        )

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the store from the snapshot. Do nothing if it is already initialized."""
        self._start_from(snapshot_to_versions(snapshot).select(self._stored_columns))

    def changes(self, updates: DataFrame) -> DataFrame:
        """Return the changelog that merging the updates would produce: new (`weight` 1) and superseded (-1) versions."""
        return compute_incident_changes(
            self.table.lookup(updates, self._key), updates.select(self._stored_columns)
        )

    def merge(self, updates: DataFrame) -> None:
        """Atomically upsert and delete incidents."""
        self.table.merge(self.changes(updates).where("weight = 1"))

    def current(self) -> DataFrame:
        return self.table.read().where("NOT withdrawn").select(self._columns)


class IncidentHistory(_IdRangePartitionedTable):
    """Every version of every incident with its validity interval (SCD Type 2), for reproducing past results."""

    _key = ("incident_id", "version_no")

    def start_from(self, snapshot: DataFrame) -> None:
        """Store the snapshot's rows as initial versions. Do nothing if the history is already initialized."""
        self._start_from(build_initial_history(snapshot))

    def record(self, updates: DataFrame) -> None:
        """Add unrecorded updates, including stale ones, and renumber the versions of the affected incidents."""
        old_history = materialize(self.table.lookup(updates, ["incident_id"]))
        new_history = build_version_history(
            old_history.select(INCIDENT_UPDATES.names).unionByName(updates)
        )
        self.table.merge(
            new_history.subtract(old_history.select(new_history.columns)).withColumn(
                "weight", lit(1)
            )
        )

    def versions(self) -> DataFrame:
        return self.table.read().withColumn("valid_from", col("updated_on"))

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the point-in-time snapshot at a wall-clock timestamp."""
        timestamp_sql = f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
        is_valid_sql = f"updated_on <= {timestamp_sql} AND (valid_to IS NULL OR valid_to > {timestamp_sql})"
        return (
            self.table.read()
            .where(f"{is_valid_sql} AND NOT withdrawn")
            .select(INCIDENTS.names)
        )

    def at_end_of(self, days: Collection[date]) -> DataFrame:
        """Return one row per version valid at the end (midnight) of any of `days`, with those days in `as_of_days`."""
        date_literals = ", ".join(
            f"DATE '{day.isoformat()}'" for day in sorted(set(days))
        )
        is_valid_sql = "CAST(updated_on AS DATE) <= day AND (valid_to IS NULL OR CAST(valid_to AS DATE) > day)"
        as_of_days_sql = f"filter(CAST(array({date_literals}) AS ARRAY<DATE>), day -> {is_valid_sql}) AS as_of_days"
        versions = self.table.read().where("NOT withdrawn")
        return versions.selectExpr(*INCIDENTS.names, as_of_days_sql).where(
            "size(as_of_days) > 0"
        )
