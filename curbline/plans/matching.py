"""Fact table build stages: offense classification, coordinate projection and street matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import addresses, locations, streets, subsets
from curbline.functions.offenses import OFFENSE_FLAGS, classify_offenses
from curbline.functions.projection import with_projected_point
from curbline.jobs.fact_table import store_facts
from curbline.plans.inputs import (
    create_fact_builder,
    resolve_output_folder,
    load_street_layer,
)
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.tables import read_table, read_tables, write_table


def offense_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the offense flags and recoded primary type of each incident."""
    classified = classify_offenses(
        read_table(spark, data_dir, "incidents"), settings.rules
    )
    return classified.select("incident_id", "primary_type", *OFFENSE_FLAGS)


def project_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project incident coordinates to metres, returning null if they are missing or far outside the UTM zone."""
    return with_projected_point(
        read_table(spark, data_dir, "incidents"), settings.zone
    ).select("incident_id", "x", "y")


def project_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project the vertices of each valid street to metres, preserving vertex order."""
    return streets.explode_street_vertices(load_street_layer(spark, data_dir), settings)


def located_incidents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the incidents in the year range that have a valid geocode."""
    geocoded = locations.located_incidents(
        read_table(spark, data_dir, "incidents"), settings
    )
    return geocoded.select("incident_id", "date", "year", "x", "y")


def nearest_street(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the nearest street to each geocoded incident, with no distance limit and keeping all ties."""
    matches = locations.find_nearest_streets(
        *read_tables(spark, data_dir, "incidents", "streets"), settings
    )
    return matches.select("incident_id", "street_id", "trans_id", "distance_m")


def snap_to_street(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Snap each geocoded incident to exactly one street and return its position on that street."""
    return locations.snap_to_streets(
        *read_tables(spark, data_dir, "incidents", "streets"), settings
    )


def street_from_block_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match incidents without a valid geocode to a street by block address."""
    return addresses.match_streets_by_block(
        *read_tables(spark, data_dir, "incidents", "streets"), settings
    )


def enrich_incidents(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write the fact table partitioned by year and return it."""
    incidents = read_table(spark, data_dir, "incidents")
    return store_facts(
        create_fact_builder(spark, data_dir, settings),
        incidents,
        f"{resolve_output_folder(spark, output)}/facts",
    )


def sample_per_year(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    limit: int | None = subsets.TRIAL_ROWS,
) -> DataFrame:
    """Write full-row trial samples (`limit` incidents and arrests per year, `limit` streets) and list their IDs."""
    incidents, arrests, street_layer = read_tables(
        spark, data_dir, "incidents", "arrests", "streets"
    )
    output_dir = resolve_output_folder(spark, output)

    def write_sample(
        table_name: str, df: DataFrame, year_expr: str, id_col: str
    ) -> DataFrame:
        table = write_table(df, f"{output_dir}/trial/{table_name}.parquet")
        return table.selectExpr(
            f"'{table_name}' AS source_table",
            f"{year_expr} AS year",
            "place",
            f"{id_col} AS row_id",
        )

    incidents = subsets.subset_per_year(
        incidents, "date", "incident_id", settings.years, limit
    )
    arrests = subsets.subset_per_year(
        arrests, "arrest_date", "arrest_id", settings.years, limit
    )
    return (
        write_sample("incidents", incidents, "sample_year", "incident_id")
        .union(write_sample("arrests", arrests, "sample_year", "arrest_id"))
        .union(
            write_sample(
                "streets",
                subsets.subset(street_layer, "street_id", limit),
                "0",
                "street_id",
            )
        )
    )
