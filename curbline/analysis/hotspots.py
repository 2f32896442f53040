"""Spatial and spatiotemporal hotspot detection using planar coordinates rather than street or area assignments."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from curbline.analysis.locations import SITE_KEY, StreetIndex, locate
from curbline.analysis.offenses import classify_incidents_in_range
from curbline.functions import planar
from curbline.functions.aggregates import sum_measures, sum_columns
from curbline.functions.calendar import seconds_between
from curbline.functions.literals import sql_double
from curbline.operators.density import find_density_clusters
from curbline.operators.joins import count_by_key, join_keyed_results
from curbline.operators.spacetime import count_nearby_events
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize, materialize_with_metrics

SQUARE_METRES_PER_KM2 = 1e6

# Critical z-score for a two-sided test at the 5% significance level.
Z_SCORE_THRESHOLD = 1.96


def count_incidents_in_street_buffers(
    incidents: DataFrame,
    streets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    radius_m: float = 50.0,
) -> DataFrame:
    """Count the incidents within `radius_m` of each valid street. An incident may match several streets or none."""
    measures = {
        "incident_count": "1",
        "violent_count": "is_violent",
        "gun_poss_count": "gun_possession",
        "arrest_count": "is_arrest",
    }
    sites = locate(
        classify_incidents_in_range(incidents, settings)
        .groupBy(*SITE_KEY)
        .agg(*sum_measures(measures)),
        settings,
    )
    street_index = StreetIndex(streets, settings)
    buffer_counts = (
        street_index.index.within(sites, radius_m)
        .groupBy("shape_id")
        .agg(*sum_columns(measures))
    )
    counts_by_shape = (
        street_index.index.shape_ids()
        .join(buffer_counts, "shape_id", "left")
        .fillna(0, list(measures))
    )
    return street_index.streets.join(counts_by_shape, "shape_id").drop("shape_id")


def estimate_violence_density(
    incidents: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    cell_m: float = 100.0,
    bandwidth_m: float = 250.0,
) -> DataFrame:
    """Estimate violent incidents per square kilometre at each grid cell centre, using a quartic kernel."""
    violent_incidents = classify_incidents_in_range(incidents, settings).where(
        "is_violent = 1"
    )
    cell_centre = [
        f"{sql_double(cell_m)} * cell_{axis} + {sql_double(cell_m / 2)}"
        for axis in "xy"
    ]
    kernel_scale = SQUARE_METRES_PER_KM2 * 3 / (math.pi * bandwidth_m**2)
    return (
        locate(count_by_key(violent_incidents, SITE_KEY), settings)
        .withColumn("cell_x", planar.explode_cell_range("x", "x", cell_m, bandwidth_m))
        .withColumn("cell_y", planar.explode_cell_range("y", "y", cell_m, bandwidth_m))
        .withColumn("reach", planar.distance_to_point(*cell_centre) / bandwidth_m)
        .where("reach < 1")
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum("copies").alias("point_count"),
            expr(
                f"{sql_double(kernel_scale)} * sum(copies * (1 - reach * reach) * (1 - reach * reach)) AS density"
            ),
        )
    )


def compute_grid_hotspot_scores(
    incidents: DataFrame, settings: Settings = DEFAULT_SETTINGS, cell_m: float = 200.0
) -> DataFrame:
    """Compute the Getis-Ord Gi* score of violent incidents for each non-empty cell, using its non-empty neighbours."""
    sites = (
        classify_incidents_in_range(incidents, settings)
        .groupBy(*SITE_KEY)
        .agg(F.sum("is_violent").alias("violent"))
    )
    cells, totals = materialize_with_metrics(
        locate(sites, settings)
        .groupBy(
            *(planar.cell_index(axis, cell_m).alias(f"cell_{axis}") for axis in "xy")
        )
        .agg(F.sum("violent").alias("violent")),
        sum="coalesce(sum(violent), 0)",
        squares="coalesce(sum(CAST(violent AS DECIMAL(18)) * violent), 0)",
    )
    # Use integer arithmetic until the last step so that equal counts give a standard deviation of exactly 0.
    n = max(totals["rows"], 1)
    mean = totals["sum"] / n
    stddev = math.sqrt(n * int(totals["squares"]) - totals["sum"] ** 2) / n
    standard_error_sql = f"{sql_double(stddev)} * sqrt(try_divide(local_cells * ({n}L - local_cells), {n - 1}L))"
    return (
        cells.selectExpr("*", "explode(sequence(-1, 1)) AS dx")
        .selectExpr("*", "explode(sequence(-1, 1)) AS dy")
        .groupBy(expr("cell_x + dx AS cell_x"), expr("cell_y + dy AS cell_y"))
        .agg(
            expr("max(IF(dx = 0 AND dy = 0, violent, NULL)) AS violent_count"),
            expr("int(count(*)) AS local_cells"),
            F.sum("violent").alias("local_violent"),
        )
        .where("violent_count IS NOT NULL")
        .selectExpr(
            "*",
            f"try_divide(local_violent - {sql_double(mean)} * local_cells, {standard_error_sql}) AS z_score",
        )
        .selectExpr(
            "*",
            f"CASE WHEN z_score >= {Z_SCORE_THRESHOLD}D THEN 'hot' WHEN z_score <= -{Z_SCORE_THRESHOLD}D THEN 'cold'"
            " ELSE 'none' END AS spot",
        )
    )


def near_repeat_counts(
    incidents: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    radius_m: float = 200.0,
    days: int = 14,
) -> DataFrame:
    """For each located violent incident, count the earlier and later violent incidents within `radius_m` and `days`."""
    event_key = ["x", "y", "date"]
    located = locate(
        classify_incidents_in_range(incidents, settings).where("is_violent = 1"),
        settings,
    )
    violent_incidents = materialize(located.select("incident_id", *event_key))
    nearby_counts = count_nearby_events(
        count_by_key(violent_incidents, event_key), radius_m, days
    )
    return join_keyed_results(
        violent_incidents, nearby_counts, event_key, "incident_id"
    ).select(
        "incident_id",
        "followers",
        "forerunners",
        seconds_between("date", "next_date").alias("seconds_to_next"),
    )


def gun_incident_clusters(
    incidents: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    radius_m: float = 50.0,
    min_incidents: int = 10,
) -> DataFrame:
    """Cluster located gun incidents with DBSCAN, labelling each as "core", "border" or "noise".

    `cluster_id` is the lowest incident id among the cluster's core points.
    """
    gun_incidents = classify_incidents_in_range(incidents, settings).where("is_gun = 1")
    sites = locate(
        count_by_key(gun_incidents, SITE_KEY, F.min("incident_id").alias("site_id")),
        settings,
    )
    clustered = find_density_clusters(
        sites.withColumn("weight", col("copies")), radius_m, min_incidents
    )
    site_labels = clustered.select(*SITE_KEY, "copies", "point_role", "cluster_id")
    labelled_incidents = join_keyed_results(
        gun_incidents, site_labels, SITE_KEY, "incident_id", partial=True
    )
    return labelled_incidents.select("incident_id", "point_role", "cluster_id")
