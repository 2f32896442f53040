"""Approximate monitoring metrics from sketches, which are built per task and merged, making them robust to skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    percentile_approx,
)

from curbline.analysis.arrests import normalize_case_numbers
from curbline.analysis.locations import (
    SITE_KEY,
    StreetIndex,
    filter_incidents_by_year,
    aggregate_incident_sites,
)
from curbline.functions.text import normalize_key
from curbline.operators.joins import join_keyed_results
from curbline.settings import DEFAULT_SETTINGS, Settings

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_BUCKET_BITS = 14

# The rank error of a quantile is at most n / accuracy for n values.
_QUANTILE_ACCURACY = 10_000

# The count error of a frequent-items sketch that tracks k items is at most this factor times n / k.
_FREQUENT_ITEMS_ERROR = 3.5


def build_case_sketches(
    incidents: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count records with a case number and build a mergeable HyperLogLog sketch of those numbers, per district and year."""
    return (
        normalize_case_numbers(filter_incidents_by_year(incidents, settings))
        .where("district IS NOT NULL")
        .groupBy("district", "year")
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg("case_number", _HLL_BUCKET_BITS).alias("cases"),
        )
    )


def estimate_distinct_cases(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cases per district and year, per district, per year and overall from `build_case_sketches` output."""
    return (
        sketches.cube("district", "year")
        .agg(
            F.sum("record_count").alias("record_count"),
            hll_union_agg("cases").alias("cases"),
        )
        .selectExpr(
            "coalesce(string(district), 'all') AS district_key",
            "coalesce(string(year), 'all') AS year_key",
            "record_count",
            "least(hll_sketch_estimate(cases), record_count) AS distinct_cases",
        )
    )


def estimate_match_distance_quantiles(
    incidents: DataFrame, streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate quantiles of the distance to the nearest street per district. An increase suggests a geocoding problem."""
    incidents = filter_incidents_by_year(incidents, settings).where(
        "district IS NOT NULL"
    )
    distances = (
        StreetIndex(streets, settings)
        .index.nearest(aggregate_incident_sites(incidents, settings))
        .groupBy(*SITE_KEY, "copies")
        .agg(F.min("distance_m").alias("distance_m"))
    )
    return (
        join_keyed_results(incidents, distances, SITE_KEY, "incident_id", partial=True)
        .groupBy("district")
        .agg(
            count("*").alias("incident_count"),
            expr("count_if(distance_m > 100) AS over_100m"),
            percentile_approx("distance_m", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "q"
            ),
            F.max("distance_m").alias("max_m"),
        )
        .selectExpr(
            "district",
            "incident_count",
            "over_100m",
            "q[0] AS p50_m",
            "q[1] AS p90_m",
            "q[2] AS p99_m",
            "max_m",
        )
    )


def find_frequent_blocks(
    incidents: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    min_share: float = 0.02,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return every block with at least `min_share` of its district's incidents, and none below `min_share - tolerance`."""
    if not 0 < tolerance < min_share:
        raise ValueError(
            f"tolerance must lie between 0 and the share, not be {tolerance}"
        )
    max_blocks = math.ceil(1 / (min_share - tolerance))
    max_items_tracked = max(
        max_blocks, math.ceil(_FREQUENT_ITEMS_ERROR / (tolerance / 2))
    )
    return (
        filter_incidents_by_year(incidents, settings)
        .select("district", normalize_key("block").alias("block"))
        .dropna()
        .groupBy("district")
        .agg(
            count("*").alias("district_total"),
            expr(f"approx_top_k(block, {max_blocks}, {max_items_tracked}) AS top"),
        )
        .selectExpr(
            "district", "inline(top) AS (block, estimated_count)", "district_total"
        )
        .where(
            col("estimated_count")
            >= (min_share - tolerance / 2) * col("district_total")
        )
    )
