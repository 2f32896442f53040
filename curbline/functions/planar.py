"""Planar geometry expressions that rely on fixed column names.

A point is (`x`, `y`), an edge runs from (`ax`, `ay`) to (`bx`, `by`), and a bounding box spans `x_min` to `x_max`
and `y_min` to `y_max`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, sequence

from curbline.functions.literals import sql_double

EDGE_COLUMNS = ("ax", "ay", "bx", "by")
BOX_COLUMNS = ("x_min", "y_min", "x_max", "y_max")

# Padding added to search bounds so that rounding errors and ties cannot exclude a candidate.
SEARCH_TOLERANCE_M = 1e-3

_DOT_PRODUCT = "((x - ax) * (bx - ax) + (y - ay) * (by - ay))"
_CROSS_PRODUCT = "((bx - ax) * (y - ay) - (by - ay) * (x - ax))"
_SQUARED_LENGTH = "((bx - ax) * (bx - ax) + (by - ay) * (by - ay))"


def _norm(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def cell_index(coordinate: str, cell_size: float) -> Column:
    return expr(f"floor(({coordinate}) / {sql_double(cell_size)})")


def explode_cell_range(
    low: str, high: str, cell_size: float, margin: float = 0.0
) -> Column:
    """Generate the index of every grid cell within `margin` of the interval from `low` to `high`."""
    margin_sql = sql_double(margin)
    return explode(
        sequence(
            cell_index(f"{low} - {margin_sql}", cell_size),
            cell_index(f"{high} + {margin_sql}", cell_size),
        )
    )


def z_order(x: str, y: str, cell_size: float) -> Column:
    """Return the Z-order (Morton) code of the point's grid cell, a sort key that preserves spatial locality."""

    def spread_bits(coordinate: str) -> str:
        return f"bigint(conv(bin(pmod(floor({coordinate} / {sql_double(cell_size)}), {2**30})), 4, 10))"

    return expr(f"{spread_bits(x)} + 2 * {spread_bits(y)}")


def distance_to_point(x: str, y: str) -> Column:
    return expr(_norm(f"x - ({x})", f"y - ({y})"))


def side_of_edge() -> Column:
    """Return the cross product: positive if the point is left of the edge, negative if right, and 0 if collinear."""
    return expr(_CROSS_PRODUCT)


def distance_to_edge() -> Column:
    """Return the distance from the point to the edge.

    Beyond either endpoint the stored vertex is used directly, so streets that share a vertex tie exactly.
    """
    return expr(
        f"CASE WHEN {_DOT_PRODUCT} <= 0 THEN {_norm('x - ax', 'y - ay')}"
        f" WHEN {_DOT_PRODUCT} >= {_SQUARED_LENGTH} THEN {_norm('x - bx', 'y - by')}"
        f" ELSE abs({_CROSS_PRODUCT}) / sqrt({_SQUARED_LENGTH}) END"
    )


def closest_point_on_edge(axis: str) -> Column:
    """Return the "x" or "y" coordinate of the closest point on the edge."""
    return expr(
        f"CASE WHEN {_DOT_PRODUCT} <= 0 THEN a{axis} WHEN {_DOT_PRODUCT} >= {_SQUARED_LENGTH} THEN b{axis}"
        f" ELSE a{axis} + (b{axis} - a{axis}) * {_DOT_PRODUCT} / {_SQUARED_LENGTH} END"
    )


def distance_to_box() -> Column:
    """Return the minimum distance from the point to the box, a lower bound for any geometry inside it."""
    return expr(
        _norm(
            "greatest(x_min - x, x - x_max, 0D)", "greatest(y_min - y, y - y_max, 0D)"
        )
    )


def distance_between_boxes(box_a: str, box_b: str) -> Column:
    """Return the minimum distance between the bounding boxes in two struct columns."""
    gaps = (
        f"greatest({box_a}.{axis}_min - {box_b}.{axis}_max, {box_b}.{axis}_min - {box_a}.{axis}_max, 0D)"
        for axis in "xy"
    )
    return expr(_norm(*gaps))


def max_distance_to_box() -> Column:
    """Return the maximum distance from the point to the box, an upper bound for any geometry inside it."""
    return expr(
        _norm("greatest(x - x_min, x_max - x)", "greatest(y - y_min, y_max - y)")
    )


def minmax_distance_to_box() -> Column:
    """Return an upper bound on the distance to the nearest geometry in a minimum bounding box.

    The bound holds because the contents of a minimum bounding box touch each of its four sides.
    This is MINMAXDIST from Roussopoulos, Kelley and Vincent, "Nearest neighbor queries", SIGMOD 1995.
    """
    x_gaps = "(abs(x - x_min), abs(x - x_max))"
    y_gaps = "(abs(y - y_min), abs(y - y_max))"
    vertical_side_bound = _norm(f"least{x_gaps}", f"greatest{y_gaps}")
    horizontal_side_bound = _norm(f"greatest{x_gaps}", f"least{y_gaps}")
    return expr(f"least({vertical_side_bound}, {horizontal_side_bound})")


def bounding_box(x_min: str, y_min: str, x_max: str, y_max: str) -> list[Column]:
    """Build aggregates that compute the minimum bounding box of a group."""
    return [
        expr(f"min({x_min}) AS x_min"),
        expr(f"min({y_min}) AS y_min"),
        expr(f"max({x_max}) AS x_max"),
        expr(f"max({y_max}) AS y_max"),
    ]


def lines_length(lines_col: str) -> Column:
    """Return the total length of the lines, excluding gaps between them. Each needs two or more `[x, y]` vertices."""
    edge_length_sql = _norm(
        "line[i][0] - line[i - 1][0]", "line[i][1] - line[i - 1][1]"
    )
    return expr(
        f"aggregate({lines_col}, 0D, (total, line) ->"
        f" aggregate(sequence(1, size(line) - 1), total, (so_far, i) -> so_far + {edge_length_sql}))"
    )
