"""Connected components and breadth-first search on spatial graphs.

These graphs have diameters of thousands of hops, so message passing at one hop per Spark job is too slow. Instead,
the edges are range-partitioned into blocks of bounded size by `place`, a locality-preserving sort key. Each task
solves its block with NumPy, and only the boundary nodes shared between blocks need further iterations. `place` affects
performance only: the results are exact for any partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, struct

from curbline.operators.graph_blocks import UNREACHED, find_roots, spread_labels
from curbline.operators.joins import get_rows_per_task
from curbline.sources.scratch import materialize, materialize_with_metrics

# Blocks with fewer edges than this are not worth the overhead of a separate task.
_MIN_BLOCK_SIZE = 5_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the minimum node ID connected to it by the integer edges (`a`, `b`)."""
    blocks, block_count = _partition_edges(
        edges.where("a != b").select("a", "b", "place"), "a", "b"
    )
    roots = materialize(
        blocks.mapInPandas(find_roots, "node long, root long, place long")
    )
    if block_count == 1:
        return roots.selectExpr("node", "root AS component")

    # A node shared by several blocks connects its local roots, giving a much smaller graph to solve recursively.
    cross_block_edges = (
        roots.selectExpr(
            "root AS a", "min(root) OVER (PARTITION BY node) AS b", "place"
        )
        .groupBy("a", "b")
        .agg(F.min("place").alias("place"))
    )
    merged_roots = connected_components(cross_block_edges).withColumnRenamed(
        "node", "root"
    )
    return (
        roots.groupBy("node")
        .agg(F.min("root").alias("root"))
        .join(merged_roots, "root", "left")
        .selectExpr("node", "coalesce(component, root) AS component")
    )


def hops_to_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `member` with its nearest `source` and the distance in `hops`. Ties go to the lowest ID.

    `memberships` has the integer columns `member`, `group` and `place`; members that share a group are one hop apart.
    The search runs on the bipartite member-group graph, at two steps per hop, so its cost is linear rather than
    quadratic in group size. `sources` has a `member` column.
    """
    blocks, block_count = _partition_edges(
        memberships.select("member", "group", "place"), "group", "member"
    )
    blocks = materialize(
        blocks.select("member", "group", spark_partition_id().alias("block"))
    )
    labels = blocks.join(sources, "member", "left_semi").selectExpr(
        "block AS block",
        "member AS node",
        "false AS is_group",
        "0L AS steps",
        "member AS source",
    )

    # Each block keeps a local label per node, and is searched again whenever another block improves one of them.
    best_label = F.min(struct("steps", "source")).over(
        Window.partitionBy("node", "is_group")
    )
    active_blocks = list(range(block_count))
    while active_blocks:
        is_active = expr(f"block IN ({', '.join(map(str, active_blocks))})")
        seed_labels = labels.where(is_active).where(f"steps != {UNREACHED}")
        cogrouped = (
            blocks.where(is_active)
            .groupBy("block")
            .cogroup(seed_labels.groupBy("block"))
        )
        merged_labels, metrics = materialize_with_metrics(
            cogrouped.applyInPandas(spread_labels, labels.schema)
            .unionByName(labels.where(~is_active))
            .withColumn("best", best_label)
            .selectExpr(
                "block",
                "node",
                "is_group",
                "best.*",
                "best < struct(steps, source) AS learned",
            ),
            blocks="collect_set(IF(learned, block, NULL))",
        )
        labels = merged_labels.drop("learned")
        active_blocks = metrics["blocks"]

    reached = labels.where(f"NOT is_group AND steps != {UNREACHED}").selectExpr(
        "node", "int(steps DIV 2)", "source"
    )
    return (
        sources.selectExpr("member", "0 AS hops", "member AS source")
        .union(reached)
        .distinct()
    )


def _partition_edges(edges: DataFrame, *tie_breakers: str) -> tuple[DataFrame, int]:
    """Range-partition the edges into one block per partition and return them with the block count."""
    edges, metrics = materialize_with_metrics(edges)
    spark = edges.sparkSession
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, metrics["rows"] // _MIN_BLOCK_SIZE
    )
    block_count = max(
        1, target_parallelism, math.ceil(metrics["rows"] / get_rows_per_task(spark))
    )
    return edges.repartitionByRange(block_count, "place", *tie_breakers), block_count
