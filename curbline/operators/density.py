"""Exact grid-based DBSCAN that avoids all-pairs comparisons in dense regions.

The plane is partitioned into cells whose diagonal is just under the radius, so all sites in a cell are neighbors
(Gan and Tao, "DBSCAN revisited", SIGMOD 2015). Only sites in *sparse* cells run a neighbor search, which bounds the
number of comparisons per site. Sites in a *dense* cell are always core points. Linking two dense cells takes only
one pair within the radius, found by splitting both into quadrants until their bounding boxes prove or rule out a link.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from curbline.functions import planar
from curbline.operators.graph import connected_components
from curbline.operators.joins import count_by_key, join_keyed_results
from curbline.sources.scratch import materialize, materialize_with_metrics

_MAX_SPARSE_CELL_SITES = 16
_CELL_KEY = ["cell_x", "cell_y"]


def find_density_clusters(
    sites: DataFrame, radius_m: float, min_weight: int
) -> DataFrame:
    """Cluster distinct points with a unique integer `site_id`, `x`, `y` and a `weight` of at least 1.

    Adds `point_role` and `cluster_id`. A site is "core" if the total weight within the radius, including its own, is
    at least `min_weight`. Core sites connected within the radius form a cluster, identified by its minimum core
    `site_id`. A non-core site within the radius of a core site is "border" and takes the minimum `cluster_id` of its
    core neighbors. All other sites are "noise".
    """
    cell_m = radius_m / math.sqrt(2) * (1 - 1e-6)
    indexed_sites, metrics = materialize_with_metrics(
        _assign_grid_cells(sites, cell_m, min_weight), crowded="count_if(crowded)"
    )
    pairs = materialize(_find_neighbor_pairs(indexed_sites, radius_m))
    core_sites = materialize(_find_core_sites(indexed_sites, pairs, cell_m, min_weight))

    neighbor_nodes = pairs.join(
        core_sites.selectExpr("site_id AS other_id", "node"), "other_id"
    ).select("site_id", "node")
    edges = (
        neighbor_nodes.toDF("site_id", "b")
        .join(core_sites, "site_id")
        .selectExpr("node AS a", "b", "place")
    )
    if metrics["crowded"]:
        dense_edges = _link_dense_cells(
            indexed_sites.where("crowded"), radius_m, cell_m
        )
        edges = edges.unionByName(
            dense_edges.join(core_sites.selectExpr("site_id AS a", "place"), "a")
        )
    components = connected_components(edges.distinct())

    # A core site shares a cluster with all its core neighbors, so one min() handles both core and border sites.
    clusters = (
        neighbor_nodes.withColumn("core", lit(False))
        .unionByName(core_sites.selectExpr("site_id", "node", "true AS core"))
        .join(components, "node", "left")
        .groupBy("site_id")
        .agg(
            expr("IF(bool_or(core), 'core', 'border') AS point_role"),
            expr("min(coalesce(component, node)) AS cluster_id"),
        )
    )
    return (
        indexed_sites.select(sites.columns)
        .join(clusters, "site_id", "left")
        .fillna("noise", ["point_role"])
    )


def _assign_grid_cells(sites: DataFrame, cell_m: float, min_weight: int) -> DataFrame:
    """Add `cell_id`, the minimum `site_id` in the site's cell, and `crowded`, which flags dense cells."""
    indexed_sites = materialize(
        sites.withColumns(
            {f"cell_{axis}": planar.cell_index(axis, cell_m) for axis in "xy"}
        )
    )
    cells = count_by_key(indexed_sites, _CELL_KEY, F.min("site_id").alias("cell_id"))
    is_dense = col("copies") > max(_MAX_SPARSE_CELL_SITES, min_weight)
    return join_keyed_results(
        indexed_sites, cells.withColumn("crowded", is_dense), _CELL_KEY, "site_id"
    )


def _find_neighbor_pairs(sites: DataFrame, radius_m: float) -> DataFrame:
    """Pair each `site_id` in a sparse cell with the `other_id` and `weight` of every neighbor, including itself."""
    search_cell_m = 2 * radius_m
    search_radius_m = radius_m + planar.SEARCH_TOLERANCE_M
    query_sites = (
        sites.where("NOT crowded")
        .withColumn(
            "column",
            planar.explode_cell_range("x", "x", search_cell_m, search_radius_m),
        )
        .withColumn(
            "row", planar.explode_cell_range("y", "y", search_cell_m, search_radius_m)
        )
    )
    candidates = sites.select(
        planar.cell_index("x", search_cell_m).alias("column"),
        planar.cell_index("y", search_cell_m).alias("row"),
        struct("site_id", "weight", "x", "y").alias("other"),
    )
    return (
        query_sites.join(candidates, ["column", "row"])
        .where(planar.distance_to_point("other.x", "other.y") <= radius_m)
        .selectExpr("site_id", "other.site_id AS other_id", "other.weight")
    )


def _find_core_sites(
    sites: DataFrame, pairs: DataFrame, cell_m: float, min_weight: int
) -> DataFrame:
    """Return the core sites. Those in the same cell share one graph `node`, identified by their minimum `site_id`."""
    neighbor_weights = pairs.groupBy("site_id").agg(F.sum("weight").alias("nearby"))
    sparse_cores = sites.join(
        neighbor_weights.where(f"nearby >= {min_weight}"), "site_id", "left_semi"
    ).selectExpr(
        "site_id", "x", "y", "min(site_id) OVER (PARTITION BY cell_id) AS node"
    )
    dense_cores = sites.where("crowded").selectExpr(
        "site_id", "x", "y", "cell_id AS node"
    )
    z_order_key = planar.z_order("x", "y", cell_m).alias("place")
    return sparse_cores.unionByName(dense_cores).select("site_id", "node", z_order_key)


def _link_dense_cells(
    dense_sites: DataFrame, radius_m: float, cell_m: float
) -> DataFrame:
    """Return edges (`a`, `b`) between the `cell_id`s of dense cells that have a pair of sites within the radius.

    A pair of quadtree cells is pruned if the bounding boxes of their sites are too far apart, confirms the edge if
    their representative sites (`witness`) are within the radius, and is otherwise split into pairs of quadrants.
    """

    def quadtree_cell(depth: int) -> Column:
        return struct(
            *(planar.cell_index(axis, cell_m / 2**depth).alias(axis) for axis in "xy")
        )

    def compute_boxes_by_parent(depth: int) -> DataFrame:
        return (
            dense_sites.groupBy(
                "cell_id",
                quadtree_cell(depth).alias("square"),
                quadtree_cell(max(depth - 1, 0)).alias("parent"),
            )
            .agg(
                *planar.bounding_box("x", "y", "x", "y"),
                F.min(struct("x", "y")).alias("witness"),
            )
            .selectExpr("parent", "struct(*) AS box")
        )

    unresolved_pairs = (
        dense_sites.select(quadtree_cell(0).alias("first"))
        .distinct()
        .selectExpr("first", "explode(sequence(first.x, first.x + 2)) AS x")
        .selectExpr("*", "explode(sequence(first.y - 2, first.y + 2)) AS y")
        .selectExpr("first", "struct(x, y) AS second")
        .where("first < second")
    )
    edges_by_depth = []
    for depth in itertools.count():
        boxes = compute_boxes_by_parent(depth)
        candidate_pairs, metrics = materialize_with_metrics(
            unresolved_pairs.join(boxes.toDF("first", "one"), "first")
            .join(boxes.toDF("second", "other"), "second")
            .where(planar.distance_between_boxes("one", "other") <= radius_m)
            .selectExpr(
                "one",
                "other",
                "one.cell_id AS a",
                "other.cell_id AS b",
                "one.witness.*",
            )
            .withColumn(
                "close",
                planar.distance_to_point("other.witness.x", "other.witness.y")
                <= radius_m,
            )
            .selectExpr(
                "a", "b", "one.square AS first", "other.square AS second", "close"
            ),
            unsure="count_if(NOT close)",
        )
        edges_by_depth.append(
            candidate_pairs.where("close").select("a", "b").distinct()
        )
        if not metrics["unsure"]:
            break
        unresolved_pairs = candidate_pairs.join(
            edges_by_depth[-1], ["a", "b"], "left_anti"
        ).select("first", "second")
    return reduce(DataFrame.union, edges_by_depth)
