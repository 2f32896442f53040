"""A persistent `LineIndex`, partitioned by map tile, for jobs that query it repeatedly with few points."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from curbline.functions.literals import sql_double
from curbline.operators.joins import fits_in_memory
from curbline.operators.nearest import LEVEL_BITS, LineIndex, LineSearch
from curbline.sources.filesystem import SharedPath
from curbline.sources.scratch import materialize_with_metrics
from curbline.sources.tables import create_empty_table, write_table

# A tile spans 64 by 64 grid cells or leaf cells, which corresponds to a box two levels above the leaves.
_TILE_BITS = 2 * LEVEL_BITS


def _tile_id_sql(
    column: str = "_column", row: str = "_row", bits: int = _TILE_BITS
) -> str:
    return f"shiftleft(shiftright({column}, {bits}), 32) + shiftright({row}, {bits})"


class TiledLineIndex(LineSearch):
    """The grid index, box hierarchy and shape records stored at `path`. Queries read only the tiles they need."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        layout = json.loads(_get_layout_path(spark, path).read_text())
        super().__init__(layout["cell_m"], layout["reach_m"], layout["size"])
        self._spark = spark
        self._path = path
        self._tables = layout["tables"]

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        return _get_layout_path(spark, path).exists()

    @staticmethod
    def store(index: LineIndex, owners: DataFrame, path: str) -> None:
        """Write an index and the `owners` records of each `shape_id`. An interrupted write does not count as stored."""
        spark, tables = owners.sparkSession, {}

        def write_tiled(
            name: str, df: DataFrame, tile_expr: str, *sort_columns: str
        ) -> DataFrame:
            tiled = (
                df.withColumn("tile", expr(tile_expr))
                .hint("rebalance", "tile")
                .sortWithinPartitions("tile", *sort_columns)
            )
            table = write_table(tiled, f"{path}/{name}", partition_by=["tile"])
            tiles = [
                int(dir_name.removeprefix("tile="))
                for dir_name in SharedPath(spark, f"{path}/{name}").names()
            ]
            tables[name] = {
                "schema": table.drop("tile").schema.jsonValue(),
                "tiles": tiles,
            }
            return table

        # Segments in a cell share shape IDs and vertices, so sorting them improves shuffle compression in each query.
        cells = write_tiled(
            "cells",
            index.cell_list(),
            _tile_id_sql(),
            "_column",
            "_row",
            "shape_id",
            "line_no",
            "piece_no",
        )
        shape_tiles = cells.select("shape_id", "tile").distinct()
        write_tiled(
            "owners_by_cells", owners.join(shape_tiles, "shape_id").distinct(), "tile"
        )
        write_tiled("leaves", index.leaf_list, _tile_id_sql())
        for shift in index.shifts():
            tile_expr = (
                _tile_id_sql("_box_column", "_box_row", _TILE_BITS - shift)
                if shift < _TILE_BITS
                else "0L"
            )
            write_tiled(f"boxes_{shift}", index.box_list(shift), tile_expr)
        layout = {
            "cell_m": index.cell_m,
            "reach_m": index.reach_m,
            "size": index.size,
            "tables": tables,
        }
        _get_layout_path(spark, path).create_text(json.dumps(layout))

    def nearest_owners(self, points: DataFrame, snap: bool = False) -> DataFrame:
        """Like `LineIndex.nearest`, but return each shape's owner records in place of its `shape_id`."""
        points, tiles = _with_tiles(
            points.where("x IS NOT NULL AND y IS NOT NULL"), self._tile_at("x", "y")
        )
        grid_results, metrics = materialize_with_metrics(
            self._look_beside(points, self._read("cells", tiles), snap),
            remote="count_if(_remote)",
        )
        matches = (
            grid_results.where("NOT _remote")
            .drop("_remote")
            .withColumn("_tile", expr(self._tile_at("x", "y")))
        )
        if metrics["remote"] and self.size["rows"]:
            # A shape's owners are stored in every tile it intersects, including the tile of the snapped point.
            snapped = self._snap_remote(
                grid_results.where("_remote").select(points.columns)
            )
            remote_matches, remote_tiles = _with_tiles(
                snapped.withColumn("_tile", expr(self._tile_at("snap_x", "snap_y")))
            )
            matches = matches.union(remote_matches.select(matches.columns))
            tiles = [*tiles, *remote_tiles]
        owners = self._read_with_tile("owners_by_cells", tiles).withColumnRenamed(
            "tile", "_tile"
        )
        return matches.join(owners, ["shape_id", "_tile"]).drop("shape_id", "_tile")

    def _snap_remote(self, points: DataFrame) -> DataFrame:
        # Levels down to the tile level are small and read in full. They determine which tiles the remote points need.
        candidates, tiles = self._at_top(points), [0]
        for shift in self.shifts():
            candidates = self._step_down(
                candidates, self._read(f"boxes_{shift}", tiles), points.columns
            )
            if shift == _TILE_BITS:
                candidates, tiles = _with_tiles(candidates, _tile_id_sql(bits=0))
        candidates, metrics = materialize_with_metrics(candidates)
        leaves = self._read("leaves", tiles)
        leaf_keys = candidates.select("_column", "_row")
        if fits_in_memory(leaf_keys, metrics["rows"]):
            leaves = leaves.join(broadcast(leaf_keys), leaf_keys.columns, "left_semi")
        return self._match_in_leaves(candidates, leaves, points.columns, snap=True)

    def _tile_at(self, x: str, y: str) -> str:
        return _tile_id_sql(
            *(f"floor({axis} / {sql_double(self.cell_m)})" for axis in (x, y))
        )

    def _read(self, name: str, tiles: Collection[int]) -> DataFrame:
        return self._read_with_tile(name, tiles).drop("tile")

    def _read_with_tile(self, name: str, tiles: Collection[int]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"]).add("tile", "long")
        table_path = f"{self._path}/{name}"
        partition_paths = [
            f"{table_path}/tile={tile}"
            for tile in set(tiles).intersection(self._tables[name]["tiles"])
        ]
        if not partition_paths:
            return create_empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*partition_paths)
        )


def _get_layout_path(spark: SparkSession, path: str) -> SharedPath:
    return SharedPath(spark, f"{path}/layout.json")


def _with_tiles(df: DataFrame, tile_expr: str = "_tile") -> tuple[DataFrame, list[int]]:
    materialized, metrics = materialize_with_metrics(
        df, tiles=f"collect_set({tile_expr})"
    )
    return materialized, metrics["tiles"]
