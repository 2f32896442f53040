"""Streaming alerts for weekly spikes in violent incidents per beat and episodes of gun incidents per block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit

from curbline.analysis.offenses import classify_incidents_in_range
from curbline.functions.aggregates import sum_measures, sum_columns
from curbline.functions.calendar import epoch_day
from curbline.functions.text import normalize_key
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize
from curbline.sources.versioned_table import CountTable, VersionedTable
from curbline.streaming.job import MAX_PATCHES, StreamJob, state_partition_sql

_PERIOD_DAYS = 91
_BEAT_COUNT_EXPRESSIONS = {
    "violent_count": "1",
    "gun_count": "is_gun",
    "arrest_count": "is_arrest",
}


class BeatAlertStream(StreamJob):
    """Maintains an alert for each beat and window of `days` calendar days with at least `min_incidents` violent incidents.

    Windows slide by one day. Counts are stored per beat and day, and each batch re-aggregates only the windows it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings = DEFAULT_SETTINGS,
        days: int = 7,
        min_incidents: int = 3,
    ) -> None:
        super().__init__(spark, path, settings)
        self._days = days
        self._min_incidents = min_incidents
        daily_partition, alert_partition = (
            state_partition_sql(spark, day, "beat", _PERIOD_DAYS)
            for day in ("day", "first_day")
        )
        self._daily = CountTable(
            spark,
            f"{path}/days",
            ["beat", "day"],
            daily_partition,
            row_count="violent_count",
        )
        self._alerts = VersionedTable(
            spark, f"{path}/alerts", ["beat", "first_day"], alert_partition
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        violent_incidents = classify_incidents_in_range(stream, self.settings).where(
            "is_violent = 1 AND beat IS NOT NULL"
        )
        return violent_incidents.selectExpr(
            "beat", "CAST(date AS DATE) AS day", "is_gun", "is_arrest"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self._daily.position:
            self._daily.add(
                batch.groupBy("beat", "day").agg(
                    *sum_measures(_BEAT_COUNT_EXPRESSIONS)
                ),
                batch_id,
            )
        if batch_id > self._alerts.position:
            self._alerts.merge(
                self._raised(batch.select("beat", "day").distinct()), batch_id
            )
        self._daily.compact(MAX_PATCHES)
        self._alerts.compact(MAX_PATCHES)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _raised(self, beat_days: DataFrame) -> DataFrame:
        max_offset = self._days - 1
        window_starts_sql = (
            f"explode(sequence(date_sub(day, {max_offset}), day)) AS first_day"
        )
        nearby_days_sql = f"explode(sequence(date_sub(day, {max_offset}), date_add(day, {max_offset}))) AS day"
        return (
            self._daily.lookup(
                beat_days.selectExpr("beat", nearby_days_sql), ["beat", "day"]
            )
            .selectExpr("*", window_starts_sql)
            .groupBy("beat", "first_day")
            .agg(*sum_columns(_BEAT_COUNT_EXPRESSIONS), lit(1).alias("weight"))
            .where(f"violent_count >= {self._min_incidents}")
            .join(
                beat_days.selectExpr("beat", window_starts_sql),
                ["beat", "first_day"],
                "left_semi",
            )
        )


def merge_episodes(
    intervals: DataFrame, max_gap_hours: int, by: Sequence[str] = ("block",)
) -> DataFrame:
    """Merge each group's intervals (`first_date` to `last_date`) that are at most `max_gap_hours` apart, summing counts.

    Intervals that start on the same day are pre-aggregated, so even the busiest block contributes at most one row per
    day to the window function. The gap must therefore be at least 24 hours.
    """
    if max_gap_hours < 24:
        raise ValueError(f"max_gap_hours must be at least 24, not {max_gap_hours}")
    aggregates = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *sum_columns(("incident_count", "violent_count")),
    ]
    window = Window.partitionBy(*by).orderBy("first_date")
    is_new_episode = expr(
        f"IF(first_date <= reached + INTERVAL {max_gap_hours} HOURS, 0, 1)"
    )
    return (
        intervals.groupBy(*by, epoch_day("first_date"))
        .agg(*aggregates)
        .withColumn(
            "reached",
            F.max("last_date").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("episode", F.sum(is_new_episode).over(window))
        .groupBy(*by, "episode")
        .agg(*aggregates)
        .drop("episode")
    )


class BlockEpisodeStream(StreamJob):
    """Sessionizes gun incidents on each block into episodes with at most `max_gap_hours` between consecutive incidents.

    Single incidents are stored too, because a late record may extend one into an episode or bridge two episodes.
    Episodes are stored as one segment per period, so a batch only needs to read the periods of its own incidents.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings = DEFAULT_SETTINGS,
        max_gap_hours: int = 72,
    ) -> None:
        super().__init__(spark, path, settings)
        self._max_gap_hours = max_gap_hours
        partition = state_partition_sql(spark, "first_date", "block", _PERIOD_DAYS)
        self._episodes = VersionedTable(
            spark, f"{path}/episodes", ["block", "period", "first_date"], partition
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            classify_incidents_in_range(stream, self.settings)
            .withColumn("block", normalize_key("block"))
            .where("is_gun = 1 AND block IS NOT NULL")
            .selectExpr(
                "block",
                "date AS first_date",
                "date AS last_date",
                "1 AS incident_count",
                "is_violent AS violent_count",
            )
            .withColumn("period", floor(epoch_day("first_date") / _PERIOD_DAYS))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self._episodes.position:
            return
        group_keys = ["block", "period"]
        if not self._episodes.exists():
            self._episodes.overwrite(
                merge_episodes(batch, self._max_gap_hours, group_keys),
                position=batch_id,
            )
            return
        existing = materialize(self._episodes.lookup(batch, group_keys))
        updated = merge_episodes(
            existing.unionByName(batch), self._max_gap_hours, group_keys
        )
        weighted = updated.withColumn("weight", lit(1)).unionByName(
            existing.withColumn("weight", lit(-1))
        )
        changes = (
            weighted.groupBy(updated.columns)
            .agg(F.sum("weight").alias("weight"))
            .where("weight != 0")
        )
        self._episodes.merge(changes, batch_id)
        self._episodes.compact(MAX_PATCHES)

    def result(self) -> DataFrame:
        return merge_episodes(self._episodes.read(), self._max_gap_hours).where(
            "incident_count > 1"
        )
