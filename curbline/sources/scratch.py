"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

Written Parquet cuts a plan's lineage and survives the loss of any executor. Unlike an RDD checkpoint it also
gives later steps column pruning and a true size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from curbline.sources.filesystem import ManagedFolder
from curbline.sources.tuning import unless_set

# Makes Spark delete a step's shuffle files once the step is written, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_local_roots: list[tempfile.TemporaryDirectory] = []
_scoped_step_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "steps_in_scope", default=None
)


def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch folder for local sessions. It is deleted when the process exits."""
    if not _local_roots:
        _local_roots.append(
            tempfile.TemporaryDirectory(prefix="curbline-", ignore_cleanup_errors=True)
        )
    return _local_roots[0]


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{_get_local_root().name}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a scratch folder path that is unique across steps and applications."""
    return f"{_get_shared_root(spark)}/curbline-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def create_step_folder(spark: SparkSession) -> ManagedFolder:
    """Create a scratch folder that is deleted when the enclosing `temporary_steps` block, if any, exits."""
    folder = ManagedFolder(spark, new_scratch_path(spark, "step"))
    if (step_folders := _scoped_step_folders.get()) is not None:
        step_folders.append(folder)
    return folder


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), reader: SparkSession | None = None
) -> DataFrame:
    """Eagerly write `df` to scratch Parquet and read it back, so that downstream steps do not recompute it.

    The result is bound to the `reader` session, which defaults to the session of `df`.
    """
    spark = reader or df.sparkSession
    folder = create_step_folder(spark)
    with unless_set(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        df.write.parquet(
            folder.path, mode="append", partitionBy=list(partition_by) or None
        )
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and also return its row count (`rows`) and the named SQL aggregates, computed in the same pass."""
    observation = Observation()
    metrics = [
        expr(f"{sql} AS `{name}`")
        for name, sql in {"rows": "count(*)", **aggregates}.items()
    ]
    return materialize(df.observe(observation, *metrics)), observation.get


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created inside the block.

    Any DataFrame derived from them must be written or collected before the block exits.
    """
    step_folders: list[ManagedFolder] = []
    token = _scoped_step_folders.set(step_folders)
    try:
        yield
    finally:
        _scoped_step_folders.reset(token)
        for folder in step_folders:
            folder.remove()
