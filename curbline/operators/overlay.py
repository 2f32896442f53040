"""Compute overlap areas between two polygon layers without constructing intersection geometries.

Each shape is reduced to *fragments* of its outline: line segments with `step` 1 where an upward ray enters the
shape and -1 where it exits. On any vertical line, the length that two shapes share is

    -1/2 * sum over pairs of their fragments of step * step * |difference in height|

so their overlap area is a sum of integrals over fragment pairs with overlapping x ranges. The formula is continuous,
so shared edges and vertices need no special handling, and it reduces to a join and an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from curbline.functions import planar
from curbline.operators.boxes import box_level, join_overlapping_boxes
from curbline.operators.outlines import SHAPE_KEY, build_outline_fragments
from curbline.sources.scratch import materialize, materialize_with_metrics

_MAX_SLABS_PER_FRAGMENT = 16


def _interpolate_y_sql(x: str, x0: str, y0: str, x1: str, y1: str) -> str:
    """Return SQL for the y value at `x` on the line through (`x0`, `y0`) and (`x1`, `y1`)."""
    return f"({y0} + ({y1} - {y0}) * (({x} - {x0}) / ({x1} - {x0})))"


def _summarize_valid_shapes(fragments: DataFrame) -> DataFrame:
    """Compute the area, bounding box and slab width of each shape that does not self-intersect.

    The slab width is the mean fragment width, or larger if the shape's parts are far apart. The area is computed
    relative to the shape's minimum y, so that rounding error is not amplified by its distance from the equator.
    """
    min_total_width = f"(max(x1) - min(x0)) / {_MAX_SLABS_PER_FRAGMENT}"
    return (
        fragments.groupBy(SHAPE_KEY)
        .agg(
            *planar.bounding_box("x0", "least(y0, y1)", "x1", "greatest(y0, y1)"),
            expr(
                "min(y0) * sum(step * (x1 - x0)) - sum(step * (x1 - x0) * (y0 + y1)) / 2 AS area"
            ),
            bool_or("crossed").alias("crossed"),
            expr(f"greatest(sum(x1 - x0), {min_total_width}) / count(*) AS slab_width"),
        )
        .where("NOT crossed AND slab_width > 0")
        .withColumn("level", box_level())
    )


def _explode_slabs(spans: DataFrame, width: str) -> DataFrame:
    return spans.withColumn(
        "slab", expr(f"explode(sequence(floor(x0 / {width}), floor(x1 / {width})))")
    )


def _clip_spans_to_fragments(
    spans: DataFrame, side: str, fragments_by_slab: DataFrame
) -> DataFrame:
    """Clip each span (`x0` to `x1`) to every overlapping fragment of the `side` shape, added as `<side>_fragment`."""
    width = f"{side}.slab_width"
    fragment_column = f"{side}_fragment"
    side_fragments = fragments_by_slab.where(f"layer = '{side}'").withColumnRenamed(
        "fragment", fragment_column
    )
    return (
        _explode_slabs(spans, width)
        .withColumn("shape_id", col(f"{side}.shape_id"))
        .join(side_fragments, ["shape_id", "slab"])
        .withColumns(
            {
                "x0": expr(f"greatest(x0, {fragment_column}.x0, slab * {width})"),
                "x1": expr(f"least(x1, {fragment_column}.x1, (slab + 1) * {width})"),
            }
        )
        .where("x0 < x1")
        .drop(*SHAPE_KEY, "slab")
    )


def compute_overlap_areas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compute pairwise overlap areas between two layers, each with a unique `shape_id` and `polygons` in metres.

    A shape is the union of its polygons minus their holes, regardless of winding order. Its polygons may overlap, but
    it is dropped if any of them self-intersects. Returns `first_id`, `second_id`, `first_area`, `second_area` and
    `overlap` for pairs whose bounding boxes overlap, so `overlap` may be 0 up to rounding error.
    """
    layers = first.withColumn("layer", lit("first")).unionByName(
        second.withColumn("layer", lit("second"))
    )
    fragments = materialize(build_outline_fragments(layers))
    shapes, metrics = materialize_with_metrics(
        _summarize_valid_shapes(fragments), levels="collect_set(level)"
    )
    outlines = fragments.where("step != 0").join(
        shapes.select(*SHAPE_KEY, "slab_width"), SHAPE_KEY
    )
    by_slab = _explode_slabs(outlines, "slab_width").selectExpr(
        *SHAPE_KEY, "slab", "struct(x0, y0, x1, y1, step) AS fragment"
    )

    spans = join_overlapping_boxes(
        shapes.where("layer = 'first'"),
        shapes.where("layer = 'second'"),
        metrics["levels"],
    )
    spans = spans.selectExpr(
        "*",
        "greatest(first.x_min, second.x_min) AS x0",
        "least(first.x_max, second.x_max) AS x1",
    )
    for side in ("first", "second"):
        spans = _clip_spans_to_fragments(spans, side, by_slab)

    def vertical_gap(x: str) -> Column:
        fields = ("x0", "y0", "x1", "y1")
        first_y, second_y = (
            _interpolate_y_sql(x, *(f"{side}_fragment.{field}" for field in fields))
            for side in ("first", "second")
        )
        return expr(f"{first_y} - {second_y}")

    # The region between two fragments is a trapezium, or two triangles if they cross.
    mean_gap = "IF(gap0 * gap1 >= 0, abs(gap0 + gap1), (gap0 * gap0 + gap1 * gap1) / abs(gap0 - gap1)) / 2"
    return (
        spans.withColumns({"gap0": vertical_gap("x0"), "gap1": vertical_gap("x1")})
        .groupBy(
            expr("first.shape_id AS first_id"), expr("second.shape_id AS second_id")
        )
        .agg(
            F.max("first.area").alias("first_area"),
            F.max("second.area").alias("second_area"),
            expr(
                f"-sum(first_fragment.step * second_fragment.step * (x1 - x0) * {mean_gap}) / 2 AS overlap"
            ),
        )
    )
