"""Maintain district totals from a stream of incident corrections and withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs.incremental import create_district_year_counts
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.streaming.job import MAX_PATCHES, StreamJob


class CorrectedTotalStream(StreamJob):
    """Starts from a snapshot and counts the latest version of each incident, regardless of update arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        snapshot: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, path, settings)
        self._counts = create_district_year_counts(path, snapshot, settings)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.apply(batch)
        self._counts.compact(MAX_PATCHES)

    def result(self) -> DataFrame:
        return self._counts.read()
