"""Join arrests to incidents incrementally as both feeds arrive.

Either side can arrive arbitrarily late, so Spark's stream-stream join would have to keep both feeds in its state store
indefinitely. Instead, they are stored as Parquet partitioned by period, and a batch reads only the periods it can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from curbline.analysis.arrests import (
    ARREST_WINDOW_DAYS,
    join_arrests_within_window,
    normalize_case_numbers,
)
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.schemas import ID, TEXT, TIME, build_schema
from curbline.sources.scratch import materialize
from curbline.sources.tables import read_stored_table, overwrite_partitions
from curbline.sources.versioned_table import VersionedTable
from curbline.streaming.job import MAX_PATCHES, StreamJob, state_partition_sql

_RECORD_KEY = ["case_number", "feed", "record_id"]
_PAIRS_SCHEMA = build_schema(
    incident_id=ID,
    arrest_id=ID,
    case_number=TEXT,
    date=TIME,
    arrest_date=TIME,
    wait_seconds=ID,
)


def union_feeds(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """Union the incident and arrest streams into the single input that `ArrestMatchStream` expects."""
    incident_records = incidents.selectExpr(
        "'incident' AS feed", "incident_id AS record_id", "case_number", "date AS time"
    )
    return incident_records.union(
        arrests.selectExpr("'arrest'", "arrest_id", "case_number", "arrest_date")
    )


def _select_incidents(records: DataFrame) -> DataFrame:
    return records.where("feed = 'incident'").selectExpr(
        "record_id AS incident_id", "case_number", "time AS date"
    )


def _select_arrests(records: DataFrame) -> DataFrame:
    return records.where("feed = 'arrest'").selectExpr(
        "record_id AS arrest_id", "case_number", "time AS arrest_date"
    )


class ArrestMatchStream(StreamJob):
    """Writes each pair from `join_arrests_within_window` exactly once, in the batch where its second record arrives."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, path, settings)
        partition = state_partition_sql(
            spark, "time", "case_number", ARREST_WINDOW_DAYS
        )
        self._records = VersionedTable(spark, f"{path}/records", _RECORD_KEY, partition)

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_records = normalize_case_numbers(stream).where("time IS NOT NULL")
        return valid_records.where(
            expr("feed = 'arrest'") | self.settings.years.holds("time")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self._records.position:
            return
        existing = materialize(self._within_reach(batch))
        new = materialize(batch.distinct().join(existing, _RECORD_KEY, "left_anti"))

        new_incident_pairs = join_arrests_within_window(
            _select_incidents(new), _select_arrests(new.unionByName(existing))
        )
        pairs = new_incident_pairs.union(
            join_arrests_within_window(
                _select_incidents(existing), _select_arrests(new)
            )
        )
        overwrite_partitions(
            pairs.withColumn("batch", lit(batch_id)), f"{self.path}/pairs", ["batch"]
        )
        self._records.merge(new.withColumn("weight", lit(1)), batch_id)
        self._records.compact(MAX_PATCHES)

    def result(self) -> DataFrame:
        return read_stored_table(self.spark, f"{self.path}/pairs", _PAIRS_SCHEMA)

    def _within_reach(self, batch: DataFrame) -> DataFrame:
        """Return stored records for the batch's case numbers from the periods that could contain a match or a duplicate."""
        if not self._records.exists():
            return batch.limit(0)
        interval_sql = f"INTERVAL {ARREST_WINDOW_DAYS} DAYS"
        window_bounds_sql = f"explode(array(time, IF(feed = 'arrest', time - {interval_sql}, time + {interval_sql}))) AS time"
        return self._records.lookup(
            batch.selectExpr("case_number", window_bounds_sql), ["case_number"]
        )
