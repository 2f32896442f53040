"""Input loaders shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import areas, series, summaries
from curbline.analysis.facts import FactBuilder
from curbline.settings import Settings
from curbline.sources.geojson_files import parse_features
from curbline.sources.scratch import new_scratch_path
from curbline.sources.tables import read_table, read_tables


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")


def create_fact_builder(
    spark: SparkSession, data_dir: str, settings: Settings
) -> FactBuilder:
    return FactBuilder(
        *read_tables(spark, data_dir, "streets", "communities"), settings
    )


def fact_rows(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return create_fact_builder(spark, data_dir, settings).build(
        read_table(spark, data_dir, "incidents")
    )


def load_monthly_series(
    spark: SparkSession, data_dir: str, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    return series.compute_monthly_totals(
        fact_rows(spark, data_dir, settings), settings, by
    )


def load_yearly_counts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return summaries.compute_yearly_street_counts(
        fact_rows(spark, data_dir, settings), settings
    )


def load_street_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load streets for queries that parse every geometry, rebalancing if there are fewer input files than cores."""
    streets = read_table(spark, data_dir, "streets")
    return (
        streets.hint("rebalance")
        if len(streets.inputFiles()) < spark.sparkContext.defaultParallelism
        else streets
    )


def load_community_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.parse_community_areas(read_table(spark, data_dir, "communities"))


def load_police_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.parse_police_beats(
        parse_features(read_table(spark, data_dir, "beats"))
    )
