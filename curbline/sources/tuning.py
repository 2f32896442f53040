"""Temporary Spark configuration defaults. Values already set on the session take precedence."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Makes Spark split a skewed join even if that adds a shuffle to the next step.
SPLIT_SKEWED_JOINS_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_BULK_WRITE_CONFIG = {
    # Let each task keep one file open per year, instead of sorting all its rows by year and spilling them.
    "spark.sql.maxConcurrentOutputFileWriters": "20",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def unless_set(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply config values for the duration of the block, skipping keys that are already set."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def bulk_write_config(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for writing large tables such as incidents."""
    return unless_set(spark, _BULK_WRITE_CONFIG)
