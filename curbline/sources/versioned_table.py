"""Versioned merge-on-read Parquet tables, whose update cost scales with the update rather than the table.

An update writes only the changed rows, as a patch in a new folder, then commits atomically by creating a small
numbered manifest that lists the active folders. Reads apply the patches, and `compact` merges them into the base data.
Files are never deleted, so concurrent readers keep a consistent snapshot.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from curbline.functions.aggregates import sum_columns
from curbline.operators.joins import broadcast_if_small, variable_bytes_sql
from curbline.operators.versions import get_latest_versions
from curbline.sources.filesystem import SharedPath
from curbline.sources.schemas import INT, build_schema
from curbline.sources.scratch import materialize_with_metrics
from curbline.sources.tables import SourceError, create_empty_table

_PARTITION_COLUMN = "part"


class VersionedTable:
    """The latest snapshot of the table at `path`, as of when this object opened or last updated it.

    If another run has committed since then, an update raises `FileExistsError` and leaves the table unchanged.

    Args:
        key: Primary key columns. They must not be null.
        partition: SQL expression for a row's non-null integer partition ID. It must always give the same value for
            the same key. An existing table keeps the expression it was created with.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], partition: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = list(key)
        versions = SharedPath(spark, f"{path}/versions").names()
        self._version = int(versions[-1].removesuffix(".json")) if versions else -1
        self._state: dict[str, Any] = {
            "partition": partition,
            "position": -1,
            "base": [],
            "patches": [],
        }
        if versions:
            self._state = json.loads(self._version_file(self._version).read_text())

    @property
    def position(self) -> int:
        """The last committed source offset, such as a batch ID or change-set number; initially -1.

        It is stored with each commit so that a restarted job can tell which updates have already been applied.
        """
        return self._state["position"]

    def exists(self) -> bool:
        return self._version >= 0

    def read(
        self, partitions: Collection[int] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to the given `partitions` and to rows that match a row of `keys`."""
        if not self.exists():
            raise SourceError(f"no table has been stored at {self._path}")
        schema = StructType.fromJson(self._state["schema"])
        base = self._scan(
            _prune_partitions(self._state["base"], partitions), schema, keys
        )
        if not (patches := _prune_partitions(self._state["patches"], partitions)):
            return base
        changes = self._scan(patches, _build_patch_schema(self._state["schema"]), keys)
        size_stats = (
            sum(patch[metric] for patch in patches) for metric in ("rows", "key_bytes")
        )
        return self._patched(
            base, changes, broadcast_if_small(changes.select(self._key), *size_stats)
        ).select(schema.names)

    def lookup(self, probe_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows that match `probe_df` on the key columns `on`, scanning only the partitions it maps to."""
        lookup_keys, metrics = materialize_with_metrics(
            probe_df.selectExpr(
                *on, f"{self._state['partition']} AS {_PARTITION_COLUMN}"
            ).distinct(),
            partitions=f"collect_set({_PARTITION_COLUMN})",
            key_bytes=variable_bytes_sql(probe_df.select(*on)),
        )
        return self.read(
            metrics["partitions"],
            broadcast_if_small(
                lookup_keys.select(*on), metrics["rows"], metrics["key_bytes"]
            ),
        )

    def overwrite(self, df: DataFrame, position: int | None = None) -> None:
        """Replace the contents of the table with `df`."""
        self._commit(
            position, schema=df.schema.jsonValue(), base=[self._write(df)], patches=[]
        )

    def merge(self, changes: DataFrame, position: int | None = None) -> None:
        """Upsert rows with `weight` 1 and delete keys that appear only with `weight` -1."""
        schema = self._state.get("schema") or changes.drop("weight").schema.jsonValue()
        cast_columns = (
            col(field.name).cast(field.dataType)
            for field in _build_patch_schema(schema)
        )
        patch = self._write(
            changes.withColumn("version", lit(self._version + 1)).select(*cast_columns)
        )
        self._commit(
            position,
            schema=schema,
            patches=_prune_partitions([*self._state["patches"], patch], None),
        )

    def compact(self, min_patches: int = 1) -> None:
        """Rewrite partitions that have at least `min_patches` patches to make them cheaper to read."""
        patch_counts = Counter(
            partition
            for patch in self._state["patches"]
            for partition in patch["partitions"]
        )
        if to_compact := {
            partition
            for partition, count in patch_counts.items()
            if count >= min_patches
        }:
            all_partitions = patch_counts.keys() | {
                partition
                for entry in self._state["base"]
                for partition in entry["partitions"]
            }
            base, patches = (
                _prune_partitions(self._state[layer], all_partitions - to_compact)
                for layer in ("base", "patches")
            )
            self._commit(
                None, base=[*base, self._write(self.read(to_compact))], patches=patches
            )

    def superseded_folders(self) -> list[str]:
        """List the data folders this version doesn't reference. A retention job may delete them while no update is running."""
        all_folders = (
            f"{self._path}/data/{write_id}/{partition}"
            for write_id in SharedPath(self._spark, f"{self._path}/data").names()
            for partition in SharedPath(
                self._spark, f"{self._path}/data/{write_id}"
            ).names()
        )
        active_folders = set(
            self._folders([*self._state["base"], *self._state["patches"]])
        )
        return [folder for folder in all_folders if folder not in active_folders]

    def _patched(
        self, base: DataFrame, changes: DataFrame, changed_keys: DataFrame
    ) -> DataFrame:
        upserts = get_latest_versions(changes, self._key, ["version", "weight"]).where(
            "weight > 0"
        )
        return base.join(changed_keys, self._key, "left_anti").unionByName(
            upserts.select(base.columns)
        )

    def _folders(self, entries: Sequence[dict]) -> list[str]:
        return [
            f"{self._path}/{entry['folder']}/{_PARTITION_COLUMN}={part}"
            for entry in entries
            for part in entry["partitions"]
        ]

    def _scan(
        self, entries: Sequence[dict], schema: StructType, keys: DataFrame | None
    ) -> DataFrame:
        if not entries:
            return create_empty_table(self._spark, schema)
        df = self._spark.read.schema(schema).parquet(*self._folders(entries))
        return (
            df
            if keys is None
            else df.join(keys, keys.columns, "left_semi").select(schema.names)
        )

    def _write(self, df: DataFrame) -> dict[str, Any]:
        folder = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        metrics = F.count("*").alias("rows"), expr(
            variable_bytes_sql(df.select(self._key))
        ).alias("key_bytes")
        partitioned_df = df.withColumn(
            _PARTITION_COLUMN, expr(self._state["partition"])
        ).hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.observe(observation, *metrics).write.parquet(
            f"{self._path}/{folder}", partitionBy=_PARTITION_COLUMN
        )
        partition_dirs = SharedPath(self._spark, f"{self._path}/{folder}").names()
        return {
            "folder": folder,
            "partitions": [int(name.partition("=")[2]) for name in partition_dirs],
            **observation.get,
        }

    def _commit(self, position: int | None, **state_updates: Any) -> None:
        state = {
            **self._state,
            **state_updates,
            "position": self.position if position is None else position,
        }
        self._version_file(self._version + 1).create_text(json.dumps(state))
        self._version, self._state = self._version + 1, state

    def _version_file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._path}/versions/{version:010d}.json")


class CountTable(VersionedTable):
    """A table whose non-key columns are counts. Patches are additive deltas, so adding them reads no existing data.

    A group is dropped when its `row_count` column reaches 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition: str,
        row_count: str,
    ) -> None:
        super().__init__(spark, path, key, partition)
        self._row_count = row_count

    def add(self, deltas: DataFrame, position: int) -> None:
        self.merge(deltas.withColumn("weight", lit(1)), position)

    def _patched(
        self, base: DataFrame, changes: DataFrame, changed_keys: DataFrame
    ) -> DataFrame:
        partial_counts = base.join(changed_keys, self._key, "left_semi").unionByName(
            changes.select(base.columns)
        )
        totals = partial_counts.groupBy(self._key).agg(
            *sum_columns(base.drop(*self._key).columns)
        )
        return base.join(changed_keys, self._key, "left_anti").unionByName(
            totals.where(f"{self._row_count} != 0")
        )


def _build_patch_schema(schema: dict) -> StructType:
    return StructType(
        [*StructType.fromJson(schema), *build_schema(weight=INT, version=INT)]
    )


def _prune_partitions(
    entries: Sequence[dict], partitions: Collection[int] | None
) -> list[dict]:
    """Restrict each manifest entry to the given partitions (all if None), dropping entries that have none left."""
    selected = None if partitions is None else set(partitions)
    pruned = (
        {
            **entry,
            "partitions": [
                p for p in entry["partitions"] if selected is None or p in selected
            ],
        }
        for entry in entries
    )
    return [entry for entry in pruned if entry["partitions"]]
