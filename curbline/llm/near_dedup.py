"""Near-duplicate detection using LSH banding of min-max signatures, verified on the full shingle sets.

Texts with identical shingle sets are merged first. Each bucket is then assigned a pivot, a text with high centrality,
and every member is compared with the pivot only, which resolves most groups in linear time. Members below the
similarity threshold for the pivot may still match each other. Those edges are computed exactly from each member's
symmetric difference with the pivot, in bounded-size tiles that each return a spanning forest, so the full list of
pairs is never materialized.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    monotonically_increasing_id,
)

from curbline.llm.minmax_hashing import MinMaxHashing
from curbline.llm.rows import (
    join_results,
    join_results_deduplicated,
    salted_join,
    row_key,
    unique_column_name,
    join_texts,
)
from curbline.operators.graph import connected_components
from curbline.operators.joins import count_by_key, get_rows_per_task
from curbline.sources.scratch import materialize

# Tile budgets are measured in shingles. Each member adds this fixed overhead to its own shingle count.
_MEMBER_COST = 250


def mark_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the minimum `doc_id` in the connected component) and `kept` (true for that doc).

    Null texts and texts without words have no shingles, match nothing and are kept. A row with a null id is kept only
    if all ids in its component are null, and ties between different texts with the same id are broken by hash. Rows
    with the same id and text are treated as one document and get the same result.
    """
    result_col = unique_column_name(docs, "found")
    joined = join_results(
        docs, _resolve_duplicates(docs, hashing).drop("copies"), result_col
    )
    return joined.withColumns(
        {name: col(result_col)[name] for name in ("n_shingles", "component_id", "kept")}
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Return one row for each document that `mark_near_duplicates` keeps, with the same columns as `docs`."""
    result_col = unique_column_name(docs, "found")
    retained_keys = (
        _resolve_duplicates(docs, hashing).where("kept").select("doc", "copies")
    )
    return join_results_deduplicated(docs, retained_keys, result_col, row_key()).drop(
        result_col
    )


def _resolve_duplicates(docs: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    sketched = docs.select(
        row_key().alias("doc"), "doc_id", hashing.sketch(col("text")).alias("sketch")
    )
    sketches = materialize(
        sketched.selectExpr("doc", "bigint(doc_id) AS doc_id", "sketch.*")
    )
    non_empty = sketches.where("n_shingles > 0")
    min_id_aggs = [F.min(name).alias(name) for name in ("doc", "doc_id")]
    nodes = materialize(
        count_by_key(
            non_empty, ["digest"], *min_id_aggs, first("buckets").alias("buckets")
        ).withColumn("node", monotonically_increasing_id())
    )

    differences = _compute_pivot_differences(
        docs, nodes, _select_pivots(nodes), hashing
    )
    pivot_edges = differences.where("linked").selectExpr(
        "node AS a", "pivot AS b", "pivot AS place"
    )
    components = connected_components(
        pivot_edges.unionByName(_link_pivot_members(differences, hashing))
    )

    members = nodes.drop("buckets").join(components, "node", "left")
    members = members.withColumn("component", coalesce("component", "node"))
    representatives = count_by_key(
        members,
        ["component"],
        expr("min(doc_id) AS component_id"),
        expr("min(doc).hash AS head_hash"),
    )
    by_digest = salted_join(members, representatives, ["component"], "node").select(
        "digest", "copies", "component_id", "head_hash"
    )
    clustered = salted_join(
        non_empty.drop("buckets"), by_digest, ["digest"], "doc"
    ).selectExpr(
        "doc",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AND doc.hash = head_hash AS kept",
    )
    empty_docs = sketches.where("n_shingles = 0").selectExpr(
        "doc", "n_shingles", "doc_id AS component_id", "true AS kept"
    )
    return count_by_key(clustered.unionByName(empty_docs), clustered.columns)


def _select_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each `node` with the `pivot` of every bucket it shares with another node. A node may be its own pivot.

    A node's centrality is the total size of its shared buckets. Each bucket's pivot is the most central node that
    shares a bucket with any of its members, so the buckets of one duplicate cluster tend to get the same pivot.
    """
    memberships = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = (
        count_by_key(memberships, ["bucket"])
        .where("copies > 1")
        .withColumn("crowd", col("copies"))
    )
    bucket_members = materialize(
        salted_join(memberships, shared_buckets, ["bucket"], "node").selectExpr(
            "node",
            "bucket",
            "struct(sum(crowd) OVER (PARTITION BY node) AS centrality, node AS pivot) AS offer",
        )
    )

    def with_best_candidate(candidates: DataFrame) -> DataFrame:
        best = count_by_key(
            candidates, ["bucket"], F.max("offer").alias("offer")
        ).select("bucket", "copies", "offer.*")
        return salted_join(bucket_members.drop("offer"), best, ["bucket"], "node")

    propagated = with_best_candidate(bucket_members).selectExpr(
        "bucket", "max(struct(centrality, pivot)) OVER (PARTITION BY node) AS offer"
    )
    return materialize(
        with_best_candidate(propagated).select("node", "pivot").distinct()
    )


def _compute_pivot_differences(
    docs: DataFrame, nodes: DataFrame, pivots: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    """Compare the shingle set of each `node` with that of each `pivot` other than itself.

    The result includes the node's set `size`, the symmetric `difference` and whether the pair matches (`linked`).
    """
    # Resolve where each shingle set is needed first, so that the sets themselves are shuffled only once.
    pivots_by_node = pivots.groupBy("node").agg(
        expr("collect_list(nullif(pivot, node)) AS pivots")
    )
    member_counts = count_by_key(
        pivots.where("node != pivot").selectExpr("pivot AS node"), ["node"]
    )
    candidates = (
        nodes.select("doc", "node")
        .join(pivots_by_node, "node")
        .join(member_counts, "node", "left")
    )
    shingle_sets = materialize(
        join_texts(candidates, docs)
        .withColumn("own", hashing.shingles(col("text")))
        .drop("doc", "text")
    )
    pivot_sets = shingle_sets.where("copies > 0").selectExpr(
        "node AS pivot", "copies", "own AS theirs"
    )
    difference_factor, size_factor = hashing.link_factors
    return materialize(
        salted_join(
            shingle_sets.selectExpr("node", "own", "explode(pivots) AS pivot"),
            pivot_sets,
            ["pivot"],
            "node",
        )
        .withColumn(
            "difference",
            expr("concat(array_except(own, theirs), array_except(theirs, own))"),
        )
        .selectExpr(
            "pivot",
            "node",
            "bigint(size(own)) AS size",
            "difference",
            f"size(difference) + {_MEMBER_COST} AS cost",
            f"{difference_factor}L * size(difference) <= {size_factor}L * (size(own) + size(theirs)) AS linked",
        )
    )


def _link_pivot_members(differences: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    """Return enough edges between the members of each pivot to preserve their connected components.

    Members that match the pivot are already connected, so only the rest probe for matches. The self-join is split into
    a grid of tiles: probing members are hashed to its rows and all members to its columns.
    """
    tile_budget = max(get_rows_per_task(differences.sparkSession), 8 * _MEMBER_COST)
    grids = count_by_key(
        differences,
        ["pivot"],
        expr(f"ceil(sum(IF(linked, 0, cost)) / {tile_budget}) AS height"),
        expr(f"ceil(sum(cost) / {tile_budget}) AS width"),
    ).where("copies > 1 AND height > 0")
    column_tiles = "sequence(own_column, height * width - 1, width)"
    row_tiles = (
        "IF(linked, array(), sequence(own_row * width, own_row * width + width - 1))"
    )
    tiles = (
        salted_join(differences, grids, ["pivot"], "node")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), height) AS own_row",
            "pmod(xxhash64(node, 1), width) AS own_column",
        )
        .selectExpr("*", f"explode(array_union({column_tiles}, {row_tiles})) AS tile")
        .selectExpr(
            "pivot",
            "tile",
            "node",
            "size",
            "difference",
            "NOT linked AND tile DIV width = own_row AS seeks",
            "tile % width = own_column AS offered",
        )
        # Otherwise Spark would reuse the join's partitioning and process all tiles of a pivot in one task.
        .repartition("pivot", "tile")
    )
    factors = hashing.link_factors
    return tiles.groupBy("pivot", "tile").applyInArrow(
        lambda tile: _build_spanning_forest(tile, *factors),
        "a long, b long, place long",
    )


def _build_spanning_forest(
    tile: pa.Table, difference_factor: int, size_factor: int
) -> pa.Table:
    """Build a spanning forest of the matches between a tile's probe side (`seeks`) and build side (`offered`).

    The symmetric difference of two sets equals the symmetric difference of their differences from the pivot.
    """
    nodes, sizes, is_probe, is_build = (
        tile[name].to_numpy() for name in ("node", "size", "seeks", "offered")
    )
    differences = tile["difference"].combine_chunks()
    shingles = differences.flatten().to_numpy()
    lengths = differences.value_lengths().to_numpy().astype(np.int64)
    row_ids = np.repeat(np.arange(len(nodes)), lengths)
    build_indices = np.flatnonzero(is_build[row_ids])
    build_indices = build_indices[np.argsort(shingles[build_indices])]
    index_shingles = shingles[build_indices]
    index_row_ids = row_ids[build_indices]

    ends = np.cumsum(lengths)
    excess = difference_factor * lengths - size_factor * sizes
    root = np.arange(len(nodes))
    for probe in np.flatnonzero(is_probe):
        probe_shingles = shingles[ends[probe] - lengths[probe] : ends[probe]]
        starts = index_shingles.searchsorted(probe_shingles)
        counts = index_shingles.searchsorted(probe_shingles, "right") - starts
        postings = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )
        overlap = np.bincount(index_row_ids[postings], minlength=len(nodes))
        is_match = (
            is_build
            & (2 * difference_factor * overlap >= excess + excess[probe])
            & (root != root[probe])
        )
        if is_match.any():
            root[np.isin(root, root[is_match])] = root[probe]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        {
            "a": nodes[non_roots],
            "b": nodes[root[non_roots]],
            "place": tile["pivot"].take(non_roots),
        }
    )
