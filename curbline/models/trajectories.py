"""K-means clustering of street segments by their crime trajectories over the full years."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr

from curbline.models.report import (
    MAX_ITERATIONS,
    FitResult,
    check_converged,
    report_metrics,
)
from curbline.operators.joins import count_by_key, join_keyed_results
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize, materialize_with_metrics
from curbline.sources.tables import write_table

_SEEDS = range(10)


def _assign_clusters(
    trajectories: DataFrame, num_trajectories: int, groups: int, max_passes: int
) -> DataFrame:
    """Assign each distinct trajectory a `cluster`, using `min(groups, num_trajectories)` clusters."""
    if num_trajectories <= groups:
        return trajectories.withColumn(
            "cluster", expr("row_number() OVER (ORDER BY counts)")
        )
    features_df = trajectories.withColumn("features", array_to_vector("course"))
    kmeans = KMeans(
        k=groups,
        weightCol="copies",
        predictionCol="cluster",
        maxIter=max_passes,
        tol=1e-3,
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        check_converged("k-means", model.summary.numIter, max_passes)
        predictions = model.transform(features_df).drop("features")
        clustered, metrics = materialize_with_metrics(
            predictions, clusters="collect_set(cluster)"
        )
        if len(metrics["clusters"]) == groups:
            return clustered
    raise RuntimeError(f"k-means left a group empty from each of {len(_SEEDS)} starts")


def trajectory_groups(
    yearly_counts: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    groups: int = 5,
    max_passes: int = MAX_ITERATIONS,
) -> FitResult:
    """Cluster segments by trajectory, ln(1 + crimes) in each full year, and write each group's centroid and size.

    Groups are numbered from lowest to highest crime. Identical trajectories are clustered as one weighted point.
    """
    years = range(settings.years.first, settings.years.last)
    segments = materialize(
        yearly_counts.where(f"year < {settings.years.last}")
        .groupBy("trans_id")
        .agg(
            F.sum("yearly_total_crimes").alias("total_crimes"),
            array(
                *(
                    expr(f"sum(IF(year = {year}, yearly_total_crimes, 0))")
                    for year in years
                )
            ).alias("counts"),
        )
    )
    trajectories, metrics = materialize_with_metrics(
        count_by_key(segments, ["counts"]).withColumn(
            "course", expr("transform(counts, n -> ln(1 + n))")
        )
    )
    clustered = _assign_clusters(trajectories, metrics["rows"], groups, max_passes)

    centroid = array(
        *(expr(f"sum(copies * course[{i}]) / sum(copies)") for i in range(len(years)))
    )
    centroids = write_table(
        clustered.groupBy("cluster")
        .agg(F.sum("copies").alias("segments"), centroid.alias("centre"))
        .withColumn(
            "group_no",
            expr(
                "row_number() OVER (ORDER BY aggregate(centre, 0D, (s, v) -> s + v), cluster)"
            ),
        ),
        f"{output}/groups",
    )
    distance_sql = "sqrt(aggregate(zip_with(course, centre, (a, b) -> (a - b) * (a - b)), 0D, (s, v) -> s + v))"
    # Safe to broadcast: there is only one centroid per group.
    assignments = clustered.join(broadcast(centroids), "cluster").selectExpr(
        "counts", "copies", "group_no", f"{distance_sql} AS centre_distance"
    )
    labeled_segments, quality = materialize_with_metrics(
        join_keyed_results(segments, assignments, ["counts"], "trans_id").drop(
            "counts"
        ),
        squared_distances="sum(centre_distance * centre_distance)",
    )
    return report_metrics(labeled_segments, output, **quality)
