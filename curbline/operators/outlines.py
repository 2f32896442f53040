"""Compute the outline of a union of polygons and detect self-intersecting polygons.

Edges are split only where they intersect another edge of the same shape, found with a join on grid cells. Between two
consecutive intersections a ring is either entirely on the shape's boundary or entirely off it, so one ray cast
classifies the whole run of edges. A ring without intersections needs one ray, regardless of its vertex count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from curbline.sources.scratch import materialize

SHAPE_KEY = ["layer", "shape_id"]
_RING_KEY = [*SHAPE_KEY, "polygon_no", "ring_no"]
_RUN_KEY = [*_RING_KEY, "run"]
# Points within this distance of an edge are treated as lying on it.
_ROUNDING_TOLERANCE_M = "1e-7D"
# A run narrower than this is effectively vertical, so ray casting cannot distinguish its sides.
_MIN_WIDTH_M = "1e-5D"


def build_outline_fragments(shapes: DataFrame) -> DataFrame:
    """Split the shapes' edges into fragments from (`x0`, `y0`) to (`x1`, `y1`), oriented left to right.

    `step` is 1 where an upward ray enters the shape and -1 where it exits. A shape is self-intersecting if `crossed`
    is true for any of its rows.
    """
    edges = materialize(_extract_edges(shapes))
    fragments = materialize(_split_edges(edges))
    return fragments.join(
        _classify_run_sides(fragments, edges), _RUN_KEY, "left"
    ).selectExpr(
        *SHAPE_KEY,
        *(
            f"{func}(start, stop).{axis} AS {axis}{i}"
            for i, func in enumerate(("least", "greatest"))
            for axis in "xy"
        ),
        "coalesce(step_heading_right * int(sign(stop.x - start.x)), 0) AS step",
        "crosses OR coalesce(crosses_at_vertex, false) AS crossed",
    )


def _extract_edges(shapes: DataFrame) -> DataFrame:
    """Return each `edge` of positive length, with its shape's mean edge length as `cell_m`."""
    next_vertex = "ring[(at + 1) % size(ring)]"
    edge_struct = f"""struct(polygon_no, ring_no, at AS edge_no, (at + 1) % size(ring) AS next_no, ring[at][0] AS x,
        ring[at][1] AS y, {next_vertex}[0] - ring[at][0] AS dx, {next_vertex}[1] - ring[at][1] AS dy) AS edge"""
    return (
        shapes.selectExpr(*SHAPE_KEY, "posexplode(polygons) AS (polygon_no, rings)")
        .selectExpr(*SHAPE_KEY, "polygon_no", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(
            *_RING_KEY,
            f"filter(ring, (p, at) -> p[0] != {next_vertex}[0] OR p[1] != {next_vertex}[1]) AS ring",
        )
        .where("size(ring) > 2")
        .selectExpr("*", "explode(sequence(0, size(ring) - 1)) AS at")
        .selectExpr(*SHAPE_KEY, edge_struct)
        .selectExpr(
            "*",
            f"avg({_edge_length_sql('edge')}) OVER (PARTITION BY {', '.join(SHAPE_KEY)}) AS cell_m",
        )
    )


def _edge_length_sql(edge: str) -> str:
    return f"sqrt({edge}.dx * {edge}.dx + {edge}.dy * {edge}.dy)"


def _signed_distance_sql(edge: str, x: str, y: str) -> str:
    """Return SQL for the signed distance from a point to an edge's line, positive on the left."""
    return f"(({edge}.dx * ({y} - {edge}.y) - {edge}.dy * ({x} - {edge}.x)) / {_edge_length_sql(edge)})"


def _cells(start: str, end: str) -> str:
    """Return SQL that explodes the range between two coordinates into cell indices."""
    low = f"least({start}, {end}) - {_ROUNDING_TOLERANCE_M}"
    high = f"greatest({start}, {end}) + {_ROUNDING_TOLERANCE_M}"
    return f"explode(sequence(floor(({low}) / cell_m), floor(({high}) / cell_m)))"


def _find_edge_intersections(edges: DataFrame) -> DataFrame:
    """Return each fractional position `t` along an `edge` where another edge crosses it or has a vertex on it."""
    # Index edges in short sections, so a long diagonal covers only the cells on its path, not its whole bounding box.
    indexed = edges.selectExpr(
        "*", f"ceil({_edge_length_sql('edge')} / cell_m) AS bits"
    )
    indexed = indexed.selectExpr("*", "explode(sequence(1L, bits)) AS bit")
    for axis in "xy":
        endpoints = (
            f"edge.{axis} + edge.d{axis} * {position} / bits"
            for position in ("(bit - 1)", "bit")
        )
        indexed = indexed.selectExpr("*", f"{_cells(*endpoints)} AS cell_{axis}")
    join_keys = [*SHAPE_KEY, "cell_x", "cell_y"]

    def endpoint_distances_sql(line: str, edge: str) -> tuple[str, str]:
        end_point = f"{edge}.x + {edge}.dx", f"{edge}.y + {edge}.dy"
        return _signed_distance_sql(
            line, f"{edge}.x", f"{edge}.y"
        ), _signed_distance_sql(line, *end_point)

    edge_dists = endpoint_distances_sql("other", "edge")
    other_dists = endpoint_distances_sql("edge", "other")
    is_crossing = " AND ".join(
        f"least({a}, {b}) < -{_ROUNDING_TOLERANCE_M} AND greatest({a}, {b}) > {_ROUNDING_TOLERANCE_M}"
        for a, b in (edge_dists, other_dists)
    )
    projection = f"((other.x - edge.x) * edge.dx + (other.y - edge.y) * edge.dy) / {_edge_length_sql('edge')}"
    is_next_edge = "other.polygon_no = edge.polygon_no AND other.ring_no = edge.ring_no AND other.edge_no = edge.next_no"
    between_ends = f"{projection} BETWEEN -{_ROUNDING_TOLERANCE_M} AND {_edge_length_sql('edge')} + {_ROUNDING_TOLERANCE_M}"
    on_edge = f"abs({other_dists[0]}) <= {_ROUNDING_TOLERANCE_M} AND {between_ends}"
    crossing_point = f"struct(edge, {edge_dists[0]} / ({edge_dists[0]} - {edge_dists[1]}) AS t, edge.polygon_no = other.polygon_no AS crosses)"
    edge_contact = f"struct(edge, greatest(0D, least(1D, {projection} / {_edge_length_sql('edge')})) AS t, false AS crosses)"
    other_contact = "struct(other AS edge, 0D AS t, false AS crosses)"
    return (
        indexed.join(indexed.selectExpr(*join_keys, "edge AS other"), join_keys)
        .where(
            f"edge != other AND (({is_crossing}) OR ({on_edge} AND NOT ({is_next_edge})))"
        )
        .selectExpr(
            *SHAPE_KEY,
            "cell_m",
            f"inline(IF({is_crossing}, array({crossing_point}), array({edge_contact}, {other_contact})))",
        )
    )


def _split_edges(edges: DataFrame) -> DataFrame:
    """Split edges at intersections into `start`-`stop` fragments. Each intersection starts a new `run` of its ring."""
    vertices = edges.selectExpr("*", "0D AS t", "false AS crosses", "0 AS contact")
    ring_window = f"PARTITION BY {', '.join(_RING_KEY)} ORDER BY edge_no, t, contact"
    return (
        vertices.unionByName(
            _find_edge_intersections(edges).withColumn("contact", lit(1))
        )
        .selectExpr("* EXCEPT (edge)", "edge.*")
        .withColumn("start", expr("struct(x + t * dx AS x, y + t * dy AS y)"))
        .selectExpr(
            *(*_RING_KEY, "edge_no", "cell_m", "crosses", "start"),
            f"coalesce(lead(start) OVER ({ring_window}), first(start) OVER ({ring_window})) AS stop",
            f"sum(contact) OVER ({ring_window}) AS run",
        )
    )


def _classify_run_sides(fragments: DataFrame, edges: DataFrame) -> DataFrame:
    """Cast a ray down from the midpoint of each run's widest fragment to find which side is inside the shape.

    Coincident edges are ordered by polygon, ring and edge number. A ring that crosses exactly at a vertex is detected
    because it winds in both directions or twice, or lies partly inside another ring of its polygon.
    """
    width = "abs(stop.x - start.x)"
    midpoint = "(start.x + stop.x) / 2 AS x, (start.y + stop.y) / 2 AS y"
    ray_origins = (
        fragments.groupBy(_RUN_KEY)
        .agg(
            expr(f"max(struct({width} AS width, edge_no, {midpoint}, cell_m)) AS probe")
        )
        .selectExpr(
            *_RUN_KEY,
            "probe.* EXCEPT (cell_m)",
            "floor(probe.x / probe.cell_m) AS slab",
        )
    )
    edges_by_slab = edges.selectExpr(
        *SHAPE_KEY, "edge", f"{_cells('edge.x', 'edge.x + edge.dx')} AS slab"
    )
    origin_key = "array(polygon_no, ring_no, edge_no)"
    edge_key = "array(edge.polygon_no, edge.ring_no, edge.edge_no)"
    by_ring = (
        ray_origins.join(edges_by_slab, [*SHAPE_KEY, "slab"])
        .where("(edge.x <= x) != (edge.x + edge.dx <= x)")
        .selectExpr(
            "*", f"{_signed_distance_sql('edge', 'x', 'y')} * sign(edge.dx) AS above"
        )
        .groupBy(
            *_RUN_KEY,
            "width",
            expr("edge.polygon_no AS other_polygon"),
            expr("edge.ring_no AS other_ring"),
        )
        .agg(
            expr(
                f"count_if(IF(abs(above) <= {_ROUNDING_TOLERANCE_M}, {edge_key} < {origin_key}, above > 0)) % 2 AS inside"
            ),
            expr(f"bool_or(abs(above) <= {_ROUNDING_TOLERANCE_M}) AS touches"),
            expr(
                f"sum(IF(above > {_ROUNDING_TOLERANCE_M}, sign(edge.dx), 0)) AS winding_below"
            ),
            expr(
                f"sum(IF(above >= -{_ROUNDING_TOLERANCE_M}, sign(edge.dx), 0)) AS winding_above"
            ),
        )
        .selectExpr(
            "*",
            "other_polygon = polygon_no AND other_ring = ring_no AS own",
            f"other_polygon = polygon_no AND width > {_MIN_WIDTH_M} AS telling",
            "IF(other_ring = 0, 1, -1) AS fills",
        )
    )
    by_polygon = by_ring.groupBy(*_RUN_KEY, "other_polygon", "telling").agg(
        expr("sum(fills * inside) = 1 AS inside_below"),
        expr("sum(fills * IF(own, 1 - inside, inside)) = 1 AS inside_above"),
        expr(
            "min(least(winding_below, winding_above)) FILTER (WHERE own AND telling) AS least_winding"
        ),
        expr(
            "max(greatest(winding_below, winding_above)) FILTER (WHERE own AND telling) AS most_winding"
        ),
        expr(
            "bit_xor(IF(inside = 1 AND NOT own, xxhash64(other_ring), 0)) AS rings_around"
        ),
        expr("bool_or(touches AND NOT own) AS on_another_ring"),
    )
    by_run = by_polygon.groupBy(_RUN_KEY).agg(
        expr("int(bool_or(inside_above)) - int(bool_or(inside_below)) AS step"),
        F.min("least_winding").alias("least_winding"),
        F.max("most_winding").alias("most_winding"),
        expr(
            "max(rings_around) FILTER (WHERE telling AND NOT on_another_ring) AS rings_around"
        ),
    )
    headings = fragments.groupBy(_RUN_KEY).agg(
        expr(
            f"max(struct({width}, edge_no, int(sign(stop.x - start.x)) AS heading)).heading AS heading"
        )
    )
    over_ring = f"OVER (PARTITION BY {', '.join(_RING_KEY)})"
    return by_run.join(headings, _RUN_KEY).selectExpr(
        *_RUN_KEY,
        "step * heading AS step_heading_right",
        f"max(most_winding) {over_ring} - min(least_winding) {over_ring} > 1"
        f" OR min(rings_around) {over_ring} != max(rings_around) {over_ring} AS crosses_at_vertex",
    )
