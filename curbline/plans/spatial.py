"""Spatial queries that relate incidents to polygons, grids and the street network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import areas, hotspots, network, segments
from curbline.plans.inputs import (
    load_community_areas,
    fact_rows,
    resolve_output_folder,
    load_police_beats,
    load_street_layer,
)
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.geojson_files import write_feature_collections
from curbline.sources.tables import read_table, read_tables


def community_by_polygon(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each geocoded incident's reported community area against the polygon that contains it."""
    incidents = read_table(spark, data_dir, "incidents")
    return areas.community_by_polygon(
        incidents, load_community_areas(spark, data_dir), settings
    )


def beat_summary_by_polygon(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the incidents, violent arrests and incidents reported under another beat within each beat polygon."""
    return areas.summarize_beats(
        read_table(spark, data_dir, "incidents"),
        load_police_beats(spark, data_dir),
        settings,
    )


def full_network_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each community's share of segments with violence or gun possession, counting incident-free ones too."""
    facts = fact_rows(spark, data_dir, settings)
    streets = load_street_layer(spark, data_dir)
    return areas.compute_network_coverage(
        facts, streets, load_community_areas(spark, data_dir), settings
    )


def beat_community_crosswalk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the intersection area of each beat and community, as weights for areal interpolation between them."""
    return areas.beat_community_crosswalk(
        load_police_beats(spark, data_dir),
        load_community_areas(spark, data_dir),
        settings,
    )


def segment_map_layer(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write a GeoJSON layer of all segments, shaded by violent incidents per kilometre, and return its properties."""
    facts = fact_rows(spark, data_dir, settings)
    streets = load_street_layer(spark, data_dir)
    layer = segments.segment_map(facts, streets, settings)
    return write_feature_collections(
        layer, f"{resolve_output_folder(spark, output)}/segment_map"
    ).drop("feature")


def street_buffer_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the incidents within a 50-metre buffer of each street."""
    return hotspots.count_incidents_in_street_buffers(
        *read_tables(spark, data_dir, "incidents", "streets"), settings
    )


def violent_density_surface(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the density of violent incidents on a 100-metre grid."""
    return hotspots.estimate_violence_density(
        read_table(spark, data_dir, "incidents"), settings
    )


def grid_hotspot_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the cells of a 200-metre grid to identify statistical hot and cold spots of violence."""
    return hotspots.compute_grid_hotspot_scores(
        read_table(spark, data_dir, "incidents"), settings
    )


def near_repeat_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each violent incident, count the others within 200 metres in the two weeks before and after it."""
    return hotspots.near_repeat_counts(
        read_table(spark, data_dir, "incidents"), settings
    )


def gun_incident_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster gun incidents by density, ignoring street and area boundaries."""
    return hotspots.gun_incident_clusters(
        read_table(spark, data_dir, "incidents"), settings
    )


def street_network_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the connected components of the street network, including isolated streets."""
    return network.find_network_components(load_street_layer(spark, data_dir), settings)


def hot_corridors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group adjacent high-violence streets into corridors."""
    return network.find_hotspot_corridors(
        fact_rows(spark, data_dir, settings),
        read_table(spark, data_dir, "streets"),
        settings,
    )


def network_distance_to_homicide(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the number of network hops from each street to the nearest homicide."""
    return network.compute_hops_to_homicide(
        read_table(spark, data_dir, "incidents"),
        load_street_layer(spark, data_dir),
        settings,
    )
