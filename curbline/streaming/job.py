"""Shared infrastructure for streaming jobs: file sources, checkpointing and micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize, temporary_steps
from curbline.sources.tuning import bulk_write_config

# Compact a partition once it has this many patches, to limit the number of files each batch reads.
MAX_PATCHES = 32
_CORES_PER_BUCKET = 8


def state_partition_sql(
    spark: SparkSession, date_expr: str, key_expr: str, period_days: int
) -> str:
    """Return a SQL expression that partitions state by date range and, on larger clusters, by key hash bucket."""
    num_buckets = max(spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET, 1)
    return f"floor(unix_date(CAST({date_expr} AS DATE)) / {period_days}) * {num_buckets} + pmod(xxhash64({key_expr}), {num_buckets})"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in `path` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables under `path` and resume on restart.

    After a restart, Spark may replay the last batch with the same ID. Every `store` implementation must therefore be
    idempotent: it either overwrites that batch's previous output or skips a batch ID it has already processed.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.path = path
        self.settings = settings

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query, before `foreachBatch`."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results stored so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query in the background.

        With an `interval`, such as "1 minute", trigger periodically. Otherwise process the available files and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available files, blocking until the query terminates."""
        self.start(stream).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The streaming session may have adaptive query execution disabled, which also disables skew join handling.
        with temporary_steps(), bulk_write_config(
            batch.sparkSession
        ), bulk_write_config(self.spark):
            self.store(materialize(batch, reader=self.spark), batch_id)
