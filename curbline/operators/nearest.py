"""Exact distance joins between points and lines, implemented as equi-joins on grid cells.

Nearly every point is close to a line and is compared only with the few segments indexed under its grid cell. The
remaining points, which may be any distance away, traverse a bounding box hierarchy, pruning at each level the boxes
that cannot contain their nearest line. No point is ever compared with more than a small part of the map.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, least

from curbline.functions import planar
from curbline.functions.literals import sql_double
from curbline.functions.planar import SEARCH_TOLERANCE_M
from curbline.operators.joins import broadcast_if_small
from curbline.sources.scratch import materialize_with_metrics
from curbline.sources.tuning import SPLIT_SKEWED_JOINS_KEY

# Shapes whose distances differ by no more than this are treated as tied.
TIE_TOLERANCE_M = 1e-6

# Each box in the hierarchy has up to 2^3 by 2^3 child boxes.
LEVEL_BITS = 3


class LineSearch:
    """Base class with the nearest-line search steps, independent of how the index tables are stored.

    Each segment is assigned to the leaf cell containing its midpoint, and each box tightly bounds a cell's segments.
    During traversal, `_limit` is an upper bound on the distance from a point to its nearest segment.
    """

    def __init__(
        self, cell_m: float, reach_m: float, size: Mapping[str, float]
    ) -> None:
        self.cell_m = cell_m
        self.reach_m = reach_m
        self.size = size
        self._leaf_m = 2 * cell_m
        extents = (
            size[f"{axis}_max"] - size[f"{axis}_min"] if size["rows"] else 0
            for axis in "xy"
        )
        self._last_column, self._last_row = (
            int(extent / self._leaf_m) for extent in extents
        )
        self._top = (
            max(0, max(self._last_column, self._last_row).bit_length() - 1)
            // LEVEL_BITS
            * LEVEL_BITS
        )

    def shifts(self) -> range:
        """Return the right shift that maps leaf indices to box indices for each level, top level first."""
        return range(self._top, -1, -LEVEL_BITS)

    def _join_within(
        self, points: DataFrame, segments_by_cell: DataFrame, radius_m: float, how: str
    ) -> DataFrame:
        conditions = [
            planar.cell_index("x", self.cell_m) == col("_column"),
            planar.cell_index("y", self.cell_m) == col("_row"),
            planar.distance_to_edge() <= radius_m,
        ]
        return points.join(segments_by_cell, conditions, how)

    def _look_beside(
        self, points: DataFrame, segments_by_cell: DataFrame, snap: bool
    ) -> DataFrame:
        """Return the nearest shapes of points within `reach_m` of a line, and one `_remote` row per other point."""
        pairs = self._join_within(
            points, segments_by_cell, self.reach_m + SEARCH_TOLERANCE_M, "left"
        )
        # Adding the cell to the window key reuses the join's partitioning, which is safe if skewed cells are split.
        splits_skew = points.sparkSession.conf.get(SPLIT_SKEWED_JOINS_KEY) == "true"
        cell_keys = (
            [planar.cell_index(axis, self.cell_m) for axis in "xy"]
            if splits_skew
            else []
        )
        return _select_nearest_shapes(
            pairs, points.columns, snap, self.reach_m, cell_keys
        )

    def _at_top(self, points: DataFrame) -> DataFrame:
        return points.selectExpr(
            "*", f"explode(sequence(0L, {self._last_column >> self._top})) AS _column"
        ).selectExpr(
            "*",
            f"explode(sequence(0L, {self._last_row >> self._top})) AS _row",
            "double('inf') AS _limit",
        )

    def _step_down(
        self, candidates: DataFrame, boxes: DataFrame, point_columns: Sequence[str]
    ) -> DataFrame:
        """Descend one level, keeping only the boxes that can contain each point's nearest segment."""
        upper_bound = F.min(planar.minmax_distance_to_box()).over(
            Window.partitionBy(*point_columns)
        )
        within_limit = planar.distance_to_box() <= col("_limit")
        return (
            candidates.join(boxes, ["_column", "_row"])
            .where(within_limit)
            .withColumn("_limit", least("_limit", upper_bound + SEARCH_TOLERANCE_M))
            .where(within_limit)
            .selectExpr(
                *point_columns, "_box_column AS _column", "_box_row AS _row", "_limit"
            )
        )

    def _match_in_leaves(
        self,
        candidates: DataFrame,
        segments: DataFrame,
        point_columns: Sequence[str],
        snap: bool,
    ) -> DataFrame:
        pairs = candidates.join(segments, ["_column", "_row"]).where(
            planar.distance_to_edge() <= col("_limit")
        )
        return _select_nearest_shapes(pairs, point_columns, snap).drop("_remote")


class LineIndex(LineSearch):
    """A spatial index of line segments, materialized once and reused across queries.

    Args:
        shapes: Rows with a unique `shape_id` and `lines_m`, its lines in metres. Shapes without lines never match.
        cell_m: Grid cell size; about one city block works best.
        reach_m: Search radius of the initial grid lookup. Neither this nor `cell_m` affects results.
    """

    def __init__(
        self, shapes: DataFrame, cell_m: float = 100.0, reach_m: float = 40.0
    ) -> None:
        self._pieces, size = materialize_with_metrics(
            _explode_line_pieces(shapes),
            x_min="min(least(ax, bx))",
            y_min="min(least(ay, by))",
            x_max="max(greatest(ax, bx))",
            y_max="max(greatest(ay, by))",
            span_m="coalesce(sum(abs(bx - ax) + abs(by - ay)), 0)",
            id_bytes="coalesce(max(octet_length(shape_id)), 0)",
        )
        super().__init__(cell_m, reach_m, size)

    def shape_ids(self) -> DataFrame:
        """Return the `shape_id` of each shape that has lines."""
        return self._pieces.where("line_no = 0 AND piece_no = 1").select("shape_id")

    def within(self, points: DataFrame, radius_m: float) -> DataFrame:
        """Join distinct points (`x`, `y` and any other columns) to each `shape_id` at most `radius_m` away."""
        pairs = self._join_within(
            points, self._cells_as_join_side(radius_m), radius_m, "inner"
        )
        return pairs.select(*points.columns, "shape_id").distinct()

    def nearest(self, points: DataFrame, snap: bool = False) -> DataFrame:
        """Join distinct points (`x`, `y` and any other columns) to their nearest shapes, including ties.

        Adds `shape_id` and `distance_m`. With `snap`, also adds the shape's closest point as `snap_x` and `snap_y`.
        """
        # Filter explicitly so that both branches reuse one shuffle; Catalyst would infer this for only one of them.
        points = points.where("x IS NOT NULL AND y IS NOT NULL")
        grid_results = self._look_beside(
            points, self._cells_as_join_side(self.reach_m + SEARCH_TOLERANCE_M), snap
        )
        matches = grid_results.where("NOT _remote").drop("_remote")
        if not self.size["rows"]:
            return matches

        candidates = self._at_top(grid_results.where("_remote").select(points.columns))
        for shift in self.shifts():
            max_boxes = min(
                self.size["rows"],
                ((self._last_column >> shift) + 1) * ((self._last_row >> shift) + 1),
            )
            boxes = broadcast_if_small(self.box_list(shift), max_boxes)
            candidates = self._step_down(candidates, boxes, points.columns)
        leaves = self._as_join_side(self.leaf_list, self.size["rows"])
        return matches.union(
            self._match_in_leaves(candidates, leaves, points.columns, snap)
        )

    def cell_list(self) -> DataFrame:
        """Return each segment keyed by every grid cell in which it may be a nearest match within `reach_m`."""
        return self._pieces_by_cell(self.reach_m + SEARCH_TOLERANCE_M)

    @cached_property
    def leaf_list(self) -> DataFrame:
        """The segments, keyed by their leaf cell in the hierarchy."""
        x_min, y_min = (sql_double(self.size[key] or 0) for key in ("x_min", "y_min"))
        midpoints = {
            "_column": f"(ax + bx) / 2 - {x_min}",
            "_row": f"(ay + by) / 2 - {y_min}",
        }
        return self._pieces.withColumns(
            {
                name: planar.cell_index(expr, self._leaf_m)
                for name, expr in midpoints.items()
            }
        )

    def box_list(self, shift: int) -> DataFrame:
        """Return the bounding boxes of one level, keyed by their parent box."""
        parent_shift = min(LEVEL_BITS, self._top - shift)
        box_keys = F.expr(f"_column >> {shift} AS _box_column"), F.expr(
            f"_row >> {shift} AS _box_row"
        )
        return (
            self.leaf_list.groupBy(*box_keys)
            .agg(
                *planar.bounding_box(
                    "least(ax, bx)",
                    "least(ay, by)",
                    "greatest(ax, bx)",
                    "greatest(ay, by)",
                )
            )
            .selectExpr(
                "*",
                f"_box_column >> {parent_shift} AS _column",
                f"_box_row >> {parent_shift} AS _row",
            )
        )

    def _as_join_side(self, segments: DataFrame, max_rows: float) -> DataFrame:
        return broadcast_if_small(segments, max_rows, max_rows * self.size["id_bytes"])

    def _cells_as_join_side(self, radius_m: float) -> DataFrame:
        cells_across = 2 + 2 * (radius_m + SEARCH_TOLERANCE_M) / self.cell_m
        max_rows = cells_across * (
            cells_across * self.size["rows"] + self.size["span_m"] / self.cell_m
        )
        return self._as_join_side(self._pieces_by_cell(radius_m), max_rows)

    def _pieces_by_cell(self, radius_m: float) -> DataFrame:
        """Explode each segment into the grid cells within `radius_m` of it.

        Grid rows are computed per grid column from the part of the segment that crosses that column, so a long
        diagonal is indexed only along its path rather than across its whole bounding box.
        """
        cell_m = self.cell_m
        margin_m = radius_m + SEARCH_TOLERANCE_M

        def interpolate_y_sql(offset_m: float, y_if_vertical: str) -> str:
            x = f"_column * {sql_double(cell_m)} + {sql_double(offset_m)}"
            return f"IF(ax = bx, {y_if_vertical}, ay + (by - ay) * greatest(0D, least(1D, ({x} - ax) / (bx - ax))))"

        return (
            self._pieces.withColumn(
                "_column",
                planar.explode_cell_range(
                    "least(ax, bx)", "greatest(ax, bx)", cell_m, margin_m
                ),
            )
            .selectExpr(
                "*",
                f"{interpolate_y_sql(-margin_m, 'ay')} AS _entry",
                f"{interpolate_y_sql(cell_m + margin_m, 'by')} AS _exit",
            )
            .withColumn(
                "_row",
                planar.explode_cell_range(
                    "least(_entry, _exit)", "greatest(_entry, _exit)", cell_m, margin_m
                ),
            )
            .drop("_entry", "_exit")
        )


def _explode_line_pieces(shapes: DataFrame) -> DataFrame:
    return (
        shapes.selectExpr("shape_id", "posexplode(lines_m) AS (line_no, line)")
        .selectExpr(
            "shape_id",
            "line_no",
            "line",
            "explode(sequence(1, size(line) - 1)) AS piece_no",
        )
        .selectExpr(
            "shape_id",
            "line_no",
            "piece_no",
            "line[piece_no - 1][0] AS ax",
            "line[piece_no - 1][1] AS ay",
            "line[piece_no][0] AS bx",
            "line[piece_no][1] AS by",
        )
    )


def _select_nearest_shapes(
    pairs: DataFrame,
    point_columns: Sequence[str],
    snap: bool,
    reach_m: float | None = None,
    cell_keys: Sequence[Column] = (),
) -> DataFrame:
    """For each point, keep the closest segment of every shape tied for the minimum distance.

    A point with no segment within `reach_m` keeps a single row, flagged as `_remote`.
    """
    point_window = Window.partitionBy(*point_columns, *cell_keys).orderBy(
        "shape_id", "distance_m", *(("line_no", "piece_no") if snap else ())
    )
    full_window = point_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    snap_columns = (
        [planar.closest_point_on_edge(axis).alias(f"snap_{axis}") for axis in "xy"]
        if snap
        else []
    )
    is_remote = (
        "false"
        if reach_m is None
        else f"coalesce(_least > {sql_double(reach_m)}, true)"
    )
    is_nearest = f"NOT _before <=> shape_id AND distance_m <= _least + {sql_double(TIE_TOLERANCE_M)}"
    return (
        pairs.withColumn("distance_m", planar.distance_to_edge())
        .withColumns(
            {
                "_least": F.min("distance_m").over(full_window),
                "_before": lag("shape_id").over(point_window),
            }
        )
        .where(f"IF({is_remote}, _before IS NULL, {is_nearest})")
        .select(
            *point_columns,
            "shape_id",
            "distance_m",
            *snap_columns,
            F.expr(f"{is_remote} AS _remote"),
        )
    )
