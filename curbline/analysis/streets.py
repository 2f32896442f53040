"""Street network parsing and projection to metres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbline.functions import planar
from curbline.functions.evaluation import with_columns_evaluated_once
from curbline.functions.geojson import with_lines
from curbline.functions.projection import project_lines_sql
from curbline.settings import DEFAULT_SETTINGS, Settings


def parse_street_network(
    streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace each street's GeoJSON geometry with parsed coordinates and derived metrics.

    `lines` is in degrees and `lines_m` in metres. Both are null, as are `line_count`, `vertex_count` and `length_m`,
    unless the street is `usable`: it has at least one line, and each line has two or more positions, all projectable.
    """
    parsed_df = with_lines(streets, settings.zone).drop("geometry")
    return with_columns_evaluated_once(
        parsed_df, lines_m=expr(project_lines_sql("lines", settings.zone))
    ).withColumns(
        {
            "usable": expr("lines IS NOT NULL"),
            "line_count": expr("array_size(lines)"),
            "vertex_count": expr("array_size(flatten(lines))"),
            "length_m": planar.lines_length("lines_m"),
        }
    )


def select_usable_streets(
    streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the `street_id` and `trans_id` of the streets that `parse_street_network` marks as usable."""
    return (
        with_lines(streets, settings.zone)
        .where("lines IS NOT NULL")
        .select("street_id", "trans_id")
    )


def explode_street_vertices(
    streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per vertex of each usable street, in metres and indexed in source order."""
    return (
        parse_street_network(streets, settings)
        .selectExpr("street_id", "posexplode(lines_m) AS (line_no, line)")
        .selectExpr("street_id", "line_no", "posexplode(line) AS (vertex_no, vertex)")
        .selectExpr(
            "street_id", "line_no", "vertex_no", "vertex[0] AS x", "vertex[1] AS y"
        )
    )


def get_distinct_street_positions(
    streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per usable street and distinct vertex position (`longitude`, `latitude`)."""
    # Adding zero normalizes -0.0 to 0.0, so that positions are deduplicated by numeric value.
    positions_sql = "transform(flatten(lines), p -> struct(p[0] + 0D AS longitude, p[1] + 0D AS latitude))"
    parsed_df = with_lines(streets, settings.zone).drop("geometry")
    return parsed_df.selectExpr("*", f"inline(array_distinct({positions_sql}))").drop(
        "lines"
    )


def get_distinct_segments(streets: DataFrame) -> DataFrame:
    """Return the distinct non-null segment IDs, including those of unusable streets."""
    return streets.select("trans_id").where("trans_id IS NOT NULL").distinct()
