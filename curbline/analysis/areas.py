"""Point-in-polygon and overlay analyses for community areas and police beats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct, try_divide

from curbline.analysis.facts import filter_segment_facts
from curbline.analysis.locations import (
    SITE_KEY,
    filter_incidents_by_year,
    locate,
    aggregate_incident_sites,
)
from curbline.analysis.offenses import classify_incidents_in_range
from curbline.analysis.streets import get_distinct_street_positions
from curbline.functions.aggregates import sum_measures, sum_columns
from curbline.functions.evaluation import with_columns_evaluated_once
from curbline.functions.geojson import with_polygons
from curbline.functions.projection import project_lines_sql
from curbline.functions.text import number, parse_integer
from curbline.operators.joins import join_keyed_results
from curbline.operators.overlay import compute_overlap_areas
from curbline.operators.polygons import find_covering_shapes
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize

GEOMETRY_STATS_COLUMNS = (
    "polygon_count",
    "hole_count",
    "vertex_count",
    "min_lon",
    "min_lat",
    "max_lon",
    "max_lat",
)


def _with_polygon_stats(features: DataFrame) -> DataFrame:
    """Replace `geometry` with `polygons` (in degrees) and `GEOMETRY_STATS_COLUMNS`, all null if there is no polygon."""
    vertices_sql = "flatten(flatten(polygons))"
    return (
        with_polygons(features)
        .drop("geometry")
        .selectExpr(
            "*",
            "array_size(polygons) AS polygon_count",
            "aggregate(polygons, 0, (holes, rings) -> holes + greatest(size(rings) - 1, 0)) AS hole_count",
            f"array_size({vertices_sql}) AS vertex_count",
            *(
                f"array_{bound}(transform({vertices_sql}, p -> p[{index}])) AS {bound}_{axis}"
                for bound in ("min", "max")
                for index, axis in enumerate(("lon", "lat"))
            ),
        )
    )


def parse_community_areas(
    communities: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each area's integer `community_area` number, name and polygons, passing through the `keep` columns."""
    area_number = parse_integer("area_num_1").alias("community_area")
    passthrough = struct(*keep).alias("kept")
    parsed = _with_polygon_stats(
        communities.select("area_id", area_number, "community", "geometry", passthrough)
    )
    return parsed.select("*", "kept.*").drop("kept")


def parse_police_beats(features: DataFrame) -> DataFrame:
    """Parse beat features (`beat_id`, `properties`, `geometry`) into polygons and columns for the known properties."""
    property_names_sql = (
        "array_join(array_sort(array_distinct(map_keys(properties))), ',')"
    )
    beats = features.selectExpr(
        "beat_id",
        "properties['beat_num'] AS beat_num",
        "properties['district'] AS district",
        f"IF(size(properties) > 0, {property_names_sql}, NULL) AS property_names",
        "properties",
        "geometry",
    )
    return _with_polygon_stats(beats)


def community_by_polygon(
    incidents: DataFrame, areas: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each located incident's reported community area against the areas that cover its point.

    `areas` is the output of `parse_community_areas`. The returned `area_id` is the lowest among covering areas with
    the reported number, falling back to the lowest among all covering areas.
    """
    # Use an empty string as the sentinel for "unreported", because null join keys never match.
    reported = expr("coalesce(string(community_area), '') AS reported")
    incidents = filter_incidents_by_year(incidents, settings).select(
        "incident_id", "date", *SITE_KEY, reported
    )
    sites = materialize(
        aggregate_incident_sites(incidents, settings, also_by=["reported"]).drop(
            "x", "y"
        )
    )
    best_match = expr(
        "min(struct(NOT string(community_area) <=> reported AS differs, area_id, community)) AS best"
    )
    area_matches = (
        find_covering_shapes(sites, areas, "area_id")
        .join(areas.select("area_id", "community_area", "community"), "area_id")
        .groupBy(*SITE_KEY, "reported")
        .agg(count("*").alias("areas"), best_match)
    )
    site_results = sites.join(area_matches, [*SITE_KEY, "reported"], "left").selectExpr(
        *sites.columns,
        "int(coalesce(areas, 0)) AS covering_areas",
        "best.area_id",
        "best.community",
        "CASE WHEN areas IS NULL THEN 'outside' WHEN reported = '' THEN 'unreported'"
        " WHEN best.differs THEN 'differs' ELSE 'agrees' END AS verdict",
    )
    validated = join_keyed_results(
        incidents, site_results, [*SITE_KEY, "reported"], "incident_id", partial=True
    )
    return validated.drop(*SITE_KEY, "reported", "date")


def summarize_beats(
    incidents: DataFrame, beats: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the located incidents in each beat, and how many of them were reported under a different beat.

    `beats` is the output of `parse_police_beats`. A point on a shared boundary counts in every beat that touches it.
    """
    measures = {
        "incident_count": "1",
        "violent_count": "is_violent",
        "violent_arrests": "is_violent * is_arrest",
    }
    sites = locate(
        classify_incidents_in_range(incidents, settings)
        .groupBy(*SITE_KEY, "beat")
        .agg(*sum_measures(measures)),
        settings,
    )
    by_reported_beat = (
        find_covering_shapes(sites.drop("x", "y"), beats, "beat_id")
        .groupBy("beat_id", "beat")
        .agg(*sum_columns(measures))
    )
    total_measures = {name: f"coalesce({name}, 0)" for name in measures}
    return (
        beats.select("beat_id", "beat_num", number("beat_num").alias("own_beat"))
        .join(by_reported_beat, "beat_id", "left")
        .groupBy("beat_id", "beat_num")
        .agg(
            *sum_measures(
                total_measures
                | {"reported_elsewhere": "IF(beat != own_beat, incident_count, 0)"}
            )
        )
        .withColumn("vi_ar", try_divide("violent_arrests", "violent_count"))
    )


def compute_network_coverage(
    facts: DataFrame,
    streets: DataFrame,
    areas: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the percentage of street segments with violent or gun-possession incidents per community name.

    The denominator includes segments with no incidents. `areas` is the output of `parse_community_areas`, and a
    segment belongs to every area that covers one of its vertices.
    """
    named_areas = areas.where("community IS NOT NULL")
    vertices = get_distinct_street_positions(
        streets.where("trans_id IS NOT NULL"), settings
    ).select("trans_id", *SITE_KEY)
    area_segments = (
        find_covering_shapes(vertices.distinct(), named_areas, "area_id")
        .select("area_id", "trans_id")
        .distinct()
    )
    aggregates = sum_measures({"violent": "is_violent", "gun_poss": "gun_possession"})
    segment_counts = filter_segment_facts(facts).groupBy("trans_id").agg(*aggregates)
    return (
        named_areas.select("area_id", "community")
        .join(area_segments, "area_id", "left")
        .select("community", "trans_id")
        .distinct()
        .join(segment_counts, "trans_id", "left")
        .groupBy("community")
        .agg(
            count("trans_id").alias("network_segments"),
            count("violent").alias("active_segments"),
            expr("count_if(violent > 0) AS violent_segments"),
            expr("count_if(gun_poss > 0) AS gun_poss_segments"),
        )
        .selectExpr(
            "*",
            "try_divide(100 * violent_segments, network_segments) AS pct_violent",
            "try_divide(100 * gun_poss_segments, network_segments) AS pct_gun_poss",
        )
    )


def beat_community_crosswalk(
    beats: DataFrame,
    areas: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    min_overlap_m2: float = 100.0,
) -> DataFrame:
    """Build an area-weighted crosswalk between parsed beats and community areas, dropping sliver overlaps."""

    def project_layer(layer: DataFrame, id_column: str) -> DataFrame:
        projectable = layer.where(
            f"forall(flatten(flatten(polygons)), p -> {settings.zone.reaches('p[0]', 'p[1]')})"
        )
        projected = expr(
            f"transform(polygons, rings -> {project_lines_sql('rings', settings.zone)})"
        )
        return with_columns_evaluated_once(projectable, metres=projected).selectExpr(
            f"{id_column} AS shape_id", "metres AS polygons"
        )

    return (
        compute_overlap_areas(
            project_layer(beats, "beat_id"), project_layer(areas, "area_id")
        )
        .where(col("overlap") >= min_overlap_m2)
        .selectExpr(
            "first_id AS beat_id",
            "second_id AS area_id",
            "overlap AS overlap_m2",
            "try_divide(overlap, first_area) AS beat_share",
            "try_divide(overlap, second_area) AS community_share",
        )
    )
