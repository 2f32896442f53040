"""Spatial joins on bounding boxes of mixed sizes, using a hierarchical grid index.

Each box is indexed in the grid whose cells are just smaller than the box, so it covers at most 5x5 cells and each
cell holds few boxes. Cell sizes are powers of four; the exponent is the box's `level`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from curbline.operators.joins import spread_join

_CELL_KEY = ["_level", "_column", "_row"]
_MIN_BOX_SIDE = 1e-6


def box_level() -> Column:
    """Return the grid `level` of the box defined by `x_min`, `y_min`, `x_max` and `y_max`."""
    return expr(
        f"int(floor(log(4, greatest(x_max - x_min, y_max - y_min, {_MIN_BOX_SIDE}D))))"
    )


def _cell_index_sql(coordinate: str) -> str:
    return f"floor({coordinate} / pow(4, _level))"


def _explode_levels(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    return df.withColumn("_level", explode(lit(list(levels)).cast("array<int>")))


def _explode_grid_cells(df: DataFrame, prefix: str = "") -> DataFrame:
    """Explode each row to the cells its box intersects at its `_level`. `prefix` qualifies the box's column names."""
    for cell_col, axis in (("_column", "x"), ("_row", "y")):
        first = _cell_index_sql(f"{prefix}{axis}_min")
        last = _cell_index_sql(f"{prefix}{axis}_max")
        df = df.withColumn(cell_col, expr(f"explode(sequence({first}, {last}))"))
    return df


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Join each point (`x`, `y`) to the boxes that contain it, boundary included. `levels` lists the boxes' levels."""
    indexed_points = _explode_levels(points, levels).withColumns(
        {"_column": expr(_cell_index_sql("x")), "_row": expr(_cell_index_sql("y"))}
    )
    return (
        spread_join(
            indexed_points,
            _explode_grid_cells(boxes.withColumnRenamed("level", "_level")),
            _CELL_KEY,
            "x, y",
        )
        .where("x BETWEEN x_min AND x_max AND y BETWEEN y_min AND y_max")
        .drop(*_CELL_KEY)
    )


def join_overlapping_boxes(
    first: DataFrame, second: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Return each pair of overlapping boxes once, as the structs `first` and `second`.

    `levels` lists the grid levels of both sides. A pair is joined at the level of its larger box, and deduplicated by
    keeping only the cell that contains the lower-left corner of the intersection.
    """
    sides = {"first": first, "second": second}

    def find_candidate_pairs(
        coarse_side: str, fine_side: str, level_filter: str
    ) -> DataFrame:
        coarse_boxes = sides[coarse_side].selectExpr(
            f"struct(*) AS {coarse_side}", "level AS _level"
        )
        fine_boxes = _explode_levels(
            sides[fine_side].selectExpr(f"struct(*) AS {fine_side}"), levels
        ).where(level_filter)
        return _explode_grid_cells(coarse_boxes, f"{coarse_side}.").join(
            _explode_grid_cells(fine_boxes, f"{fine_side}."), _CELL_KEY
        )

    pairs = find_candidate_pairs("first", "second", "second.level <= _level")
    pairs = pairs.unionByName(
        find_candidate_pairs("second", "first", "first.level < _level")
    )
    for cell_col, axis in (("_column", "x"), ("_row", "y")):
        overlap_min = f"greatest(first.{axis}_min, second.{axis}_min)"
        pairs = pairs.where(
            f"{overlap_min} <= least(first.{axis}_max, second.{axis}_max) AND {cell_col} = {_cell_index_sql(overlap_min)}"
        )
    return pairs.select("first", "second")
