"""GeoJSON parsing into nested arrays. Single and multi-part geometries share a schema; invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, from_json, get, lit, to_json

from curbline.functions.evaluation import with_columns_evaluated_once
from curbline.functions.projection import UtmZone

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(json_col: str, fields_ddl: str) -> Column:
    """Parse a JSON string into the given fields, which are null unless the string is exactly one JSON object.

    `from_json` stops reading after the first value, so the string is wrapped in an envelope whose last member
    is reached only if the object has no trailing content.
    """
    wrapped_json = concat(lit('[{"body":'), json_col, lit(',"whole":true}]'))
    envelopes = from_json(
        wrapped_json,
        f"array<struct<body: struct<{fields_ddl}>, whole: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    return get(F.filter(envelopes, lambda envelope: envelope["whole"]), 0)["body"]


def _with_coordinates(
    df: DataFrame, geometry_type: str, depth: int, output_col: str, is_valid_sql: str
) -> DataFrame:
    """Add the coordinates of a single or multi-part `geometry_type` as `output_col`.

    The column is null unless `is_valid_sql`, a predicate on `_parts`, is true.
    """
    coordinates_json = expr(
        f"CASE _shape.type WHEN '{geometry_type}' THEN concat('[', _shape.coordinates, ']')"
        f" WHEN 'Multi{geometry_type}' THEN _shape.coordinates END"
    )
    parsed_df = df.withColumn(
        "_shape", parse_json_object("geometry", "type: string, coordinates: string")
    ).withColumn(
        "_parts",
        from_json(
            coordinates_json,
            "array<" * depth + "double" + ">" * depth,
            _STRICT_JSON_OPTIONS,
        ),
    )
    return with_columns_evaluated_once(
        parsed_df, **{output_col: expr(f"IF({is_valid_sql}, _parts, NULL)")}
    ).drop("_shape", "_parts")


def with_lines(df: DataFrame, zone: UtmZone) -> DataFrame:
    """Parse `geometry` into a `lines` column: an array of lines, each an array of positions in degrees.

    The column is null unless there is at least one line and each has two or more positions, all projectable in `zone`.
    """
    in_bounds_sql = zone.reaches("get(p, 0)", "get(p, 1)")
    is_valid_sql = f"size(_parts) > 0 AND forall(_parts, line -> size(line) >= 2 AND forall(line, p -> {in_bounds_sql}))"
    return _with_coordinates(df, "LineString", 3, "lines", is_valid_sql)


def with_polygons(df: DataFrame) -> DataFrame:
    """Parse `geometry` into a `polygons` column of rings of positions in degrees; null if empty or invalid."""
    positions_sql = "flatten(flatten(_parts))"
    is_finite_sql = "abs(get(p, 0)) < double('inf') AND abs(get(p, 1)) < double('inf')"
    return _with_coordinates(
        df,
        "Polygon",
        4,
        "polygons",
        f"size({positions_sql}) > 0 AND forall({positions_sql}, p -> {is_finite_sql})",
    )


def to_geojson_feature(properties: Column, geometry_json: Column) -> Column:
    """Serialize a GeoJSON Feature from a properties struct and a nullable geometry JSON string."""
    return concat(
        lit('{"type":"Feature","properties":'),
        to_json(properties, {"ignoreNullFields": "false"}),
        lit(',"geometry":'),
        coalesce(geometry_json, lit("null")),
        lit("}"),
    )
