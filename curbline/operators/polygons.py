"""An exact point-in-polygon join that never joins a point to a full polygon geometry.

Points are first joined to polygon bounding boxes. Each polygon is split into horizontal slabs of its mean edge height,
so a point is then joined only to the few edges in its slab, and ray casting counts those that pass to its right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbline.functions import planar
from curbline.operators.boxes import box_level, join_points_to_boxes
from curbline.operators.joins import spread_join
from curbline.sources.scratch import materialize, materialize_with_metrics

# The vertex after vertex `i`. Wraps around, which implicitly closes open rings.
_NEXT_VERTEX_SQL = "ring[(i + 1) % size(ring)]"


def _explode_polygons(shapes: DataFrame, id_column: str) -> DataFrame:
    total_edge_height = (
        "aggregate(filter(rings, ring -> size(ring) > 0), 0D, (total, ring) ->"
        f" aggregate(sequence(0, size(ring) - 1), total, (so_far, i) -> so_far + abs({_NEXT_VERTEX_SQL}[1] - ring[i][1])))"
    )
    return (
        shapes.selectExpr(id_column, "posexplode(polygons) AS (polygon_no, rings)")
        .where("array_size(get(rings, 0)) > 0")
        .selectExpr(
            "*",
            *(
                f"array_{bound}(transform(rings[0], p -> p[{index}])) AS {axis}_{bound}"
                for bound in ("min", "max")
                for index, axis in enumerate("xy")
            ),
            f"greatest({total_edge_height} / size(flatten(rings)), 1e-12D) AS slab_height",
        )
        .withColumn("level", box_level())
    )


def _slab_index_sql(y: str) -> str:
    return f"floor(({y} - y_min) / slab_height)"


def _index_edges_by_slab(polygons: DataFrame, id_column: str) -> DataFrame:
    return (
        polygons.selectExpr("*", "posexplode(rings) AS (ring_no, ring)")
        .where("size(ring) > 0")
        .selectExpr("*", "explode(sequence(0, size(ring) - 1)) AS i")
        .selectExpr(
            "*",
            "ring[i][0] AS ax",
            "ring[i][1] AS ay",
            f"{_NEXT_VERTEX_SQL}[0] AS bx",
            f"{_NEXT_VERTEX_SQL}[1] AS by",
        )
        .selectExpr(
            id_column,
            "polygon_no",
            "ring_no",
            *planar.EDGE_COLUMNS,
            f"explode(sequence({_slab_index_sql('least(ay, by)')}, {_slab_index_sql('greatest(ay, by)')})) AS slab",
        )
    )


def find_covering_shapes(
    points: DataFrame, shapes: DataFrame, id_column: str
) -> DataFrame:
    """Join distinct points (`longitude`, `latitude` and any other columns) to the ID of each shape covering them.

    `shapes` has `polygons` in degrees, treated as planar coordinates. A shape covers a point that lies inside or on
    the boundary of one of its polygons and not strictly inside a hole of that polygon. Winding order is ignored.
    """
    polygons, metrics = materialize_with_metrics(
        _explode_polygons(shapes, id_column), levels="collect_set(level)"
    )
    planar_points = materialize(
        points.selectExpr("struct(*) AS point", "longitude AS x", "latitude AS y")
    )
    points_by_slab = join_points_to_boxes(
        planar_points, polygons.drop("rings"), metrics["levels"]
    ).selectExpr(
        "point", "x", "y", id_column, "polygon_no", f"{_slab_index_sql('y')} AS slab"
    )
    straddles_ray = "(ay <= y) != (by <= y)"
    return (
        spread_join(
            points_by_slab,
            _index_edges_by_slab(polygons, id_column),
            [id_column, "polygon_no", "slab"],
            "x, y",
        )
        .where("y BETWEEN least(ay, by) AND greatest(ay, by) AND x <= greatest(ax, bx)")
        .withColumn("side", planar.side_of_edge())
        .groupBy("point", id_column, "polygon_no", "ring_no")
        .agg(
            expr(
                f"count_if({straddles_ray} AND sign(side) = sign(by - ay)) % 2 = 1 AS inside"
            ),
            expr("bool_or(side = 0 AND x >= least(ax, bx)) AS on_edge"),
        )
        .groupBy("point", id_column)
        .agg(
            expr(
                "collect_set(polygon_no) FILTER (WHERE ring_no = 0 AND (inside OR on_edge)) AS in_outline"
            ),
            expr(
                "collect_set(polygon_no) FILTER (WHERE ring_no > 0 AND inside AND NOT on_edge) AS in_hole"
            ),
        )
        .where("size(array_except(in_outline, in_hole)) > 0")
        .select("point.*", id_column)
    )
