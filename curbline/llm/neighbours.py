"""Approximate nearest neighbour search using a kd-tree over a few Gaussian random projections.

A projected squared distance is the true squared distance times a chi-square variable. A query therefore visits points
in order of projected distance, computes each exact distance in the original space, and terminates once any point
closer than its current k-th nearest would have been found with high probability (Sun, Wang, Qin, Zhang and Lin,
"SRS", 2014).

The top levels of the tree partition the rows into blocks of bounded size, and each task builds the subtree for its
block. A query searches its home block first, then only the blocks that the early termination test cannot prune. How
many remain depends on the data: few if near neighbours are well separated from the other points, nearly all if the
vectors are uniform noise.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pandas_udf,
    posexplode_outer,
    row_number,
    size,
)

from curbline.llm.kd_tree import KdCells, KdTree
from curbline.llm.rows import bounded_sample
from curbline.sources.scratch import materialize

_VALID_EMBEDDING_SQL = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"""
_SAMPLES_PER_CELL = 8


@dataclass(frozen=True)
class ProjectionIndex:
    """Materialized `vectors` (`vec_id`, `embedding`, `cell`) and the number of blocks (`parts`) in each of the `cells`."""

    vectors: DataFrame
    projection: np.ndarray
    cells: KdCells
    parts: np.ndarray


def build_index(
    embeddings: DataFrame,
    num_projections: int = 8,
    block_rows: int = 8192,
    sample_rows: int = 65536,
    seed: int = 0,
) -> ProjectionIndex:
    """Index every valid row of `embeddings` (`vec_id`, `embedding`).

    Only the top splits of the tree are fitted on a sample, of at most `sample_rows`. A cell that still has more than
    `block_rows` rows, for example because of duplicate vectors, is hash-partitioned by id.

    Rows are skipped if their id is null, or if their vector is null, is all zeros, contains a null or non-finite
    component, or does not have the most common dimension.
    """
    valid_rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        _VALID_EMBEDDING_SQL
    )
    dimension_counts = valid_rows.groupBy(size("embedding").alias("length")).count()
    dimension, num_rows = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_rows = valid_rows.where(size("embedding") == dimension)
    projection = np.random.default_rng(seed).standard_normal(
        (dimension, num_projections)
    )

    @pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(_to_matrix(vectors) @ projection))

    sample = bounded_sample(
        valid_rows.select("vec_id", project("embedding").alias("point")),
        sample_rows,
        "vec_id",
    )
    points = np.array([row.point for row in sample.collect()]).reshape(
        -1, num_projections
    )
    cells = KdCells(
        points,
        min(
            num_rows // block_rows, len(points) // (2 * _SAMPLES_PER_CELL)
        ).bit_length(),
    )

    @pandas_udf("long")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(cells.locate(_to_matrix(vectors) @ projection))

    vectors = materialize(valid_rows.withColumn("cell", assign_cell("embedding")))
    blocks_per_cell = np.zeros(cells.count, int)
    for cell, count in vectors.groupBy("cell").count().collect():
        blocks_per_cell[cell] = math.ceil(count / block_rows)
    return ProjectionIndex(vectors, projection, cells, blocks_per_cell)


def find_nearest_neighbours(
    index: ProjectionIndex, queries: DataFrame, k: int = 10, confidence: float = 0.99
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query (`vec_id`, `embedding`).

    The result has `query_id`, `rank`, `vec_id` and `score`, the Euclidean distance between the original vectors. Ties
    are broken by the smaller id. Each true neighbour is found with probability at least `confidence`. A query never
    matches its own id, invalid queries return no rows, and duplicate ids count once, at their minimum distance.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be at least 1, and confidence between 0 and 1")
    search = _KnnSearch(index.projection, index.cells, k, confidence)
    valid_queries = materialize(
        queries.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .where(_VALID_EMBEDDING_SQL)
        .where(size("embedding") == len(index.projection))
    )
    spark = valid_queries.sparkSession
    # Safe to broadcast: the number of cells is at most a fraction of the sample size.
    layout = {
        "cell": range(index.cells.count),
        "parts": index.parts,
        "first_block": index.parts.cumsum() - index.parts,
    }
    cell_lookup = broadcast(spark.createDataFrame(pa.table(layout)))
    blocks = index.vectors.join(cell_lookup, "cell").selectExpr(
        "cell",
        "pmod(xxhash64(vec_id), parts) AS part",
        "first_block",
        "vec_id",
        "embedding",
        "double(NULL) AS bound",
    )
    num_partitions = int(
        np.clip(
            index.parts.sum(), 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    )

    def search_blocks(bounded_queries: DataFrame, home_only: bool) -> DataFrame:
        cells = posexplode_outer(
            search.cells_to_visit(home_only)("embedding", "bound")
        ).alias("order", "cell")
        probes = (
            bounded_queries.select("*", cells)
            .join(cell_lookup.where("parts > 0"), "cell")
            .selectExpr(
                "*", "IF(`order` = 0, pmod(xxhash64(vec_id), parts), -1) AS own"
            )
            .withColumn(
                "part",
                expr(
                    "own"
                    if home_only
                    else "explode(array_remove(sequence(0L, parts - 1), own))"
                ),
            )
        )
        return (
            blocks.unionByName(probes.select(blocks.columns))
            .repartitionById(
                num_partitions, expr(f"int((first_block + part) % {num_partitions})")
            )
            .sortWithinPartitions("cell", "part", col("bound").isNotNull())
            .mapInPandas(search.in_blocks, "query_id long, vec_id long, score double")
        )

    home_results = materialize(
        search_blocks(valid_queries.withColumn("bound", lit(math.inf)), home_only=True)
    )
    bounds = home_results.groupBy(col("query_id").alias("vec_id")).agg(
        expr(f"IF(count(*) = {k}, max(score), NULL)")
    )
    queries_with_bounds = valid_queries.join(
        bounds.toDF("vec_id", "bound"), "vec_id", "left"
    ).fillna({"bound": math.inf})
    return (
        home_results.unionByName(search_blocks(queries_with_bounds, home_only=False))
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("query_id").orderBy("score", "vec_id")
            ),
        )
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the inverse CDF of the chi-square distribution with `dof` degrees of freedom at `probability`."""

    def cdf(value: float) -> float:
        powers = (dof / 2 + i for i in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 3.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _to_matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


class _KnnSearch:
    """Executor-side search logic. A query's `bound` is the distance to its k-th nearest neighbour so far."""

    def __init__(
        self, projection: np.ndarray, cells: KdCells, k: int, confidence: float
    ) -> None:
        self._projection = projection
        self._cells = cells
        self._k = k
        self._quantile = chi_square_quantile(confidence, projection.shape[1])

    def _reach(self, point: np.ndarray, bound: float) -> float:
        """Return the squared search radius in projected space, with a tolerance for rounding error."""
        return self._quantile * bound * bound + 1e-20 * (point @ point)

    def cells_to_visit(self, home_only: bool) -> Callable[..., Column]:
        """Build a UDF that maps a query's vector and bound to the cells to search.

        The home cell comes first, followed by all other cells within the search radius unless `home_only` is set.
        """

        def get_candidate_cells(
            point: np.ndarray, home_cell: int, bound: float
        ) -> np.ndarray:
            if home_only:
                return np.int32([home_cell])
            nearby_cells = np.flatnonzero(
                self._cells.squared_distances(point) <= self._reach(point, bound)
            )
            return np.append(home_cell, nearby_cells[nearby_cells != home_cell]).astype(
                np.int32
            )

        @pandas_udf("array<int>")
        def candidate_cells_udf(vectors: pd.Series, bounds: pd.Series) -> pd.Series:
            # Project row by row, so that rounding gives a query the same home cell regardless of its batch.
            points = np.array(
                [vector @ self._projection for vector in _to_matrix(vectors)]
            )
            return pd.Series(
                map(get_candidate_cells, points, self._cells.locate(points), bounds),
                dtype=object,
            )

        return candidate_cells_udf

    def in_blocks(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Search each block by buffering its vectors, which must arrive first, and then streaming its queries."""
        chunks = (
            chunk
            for batch in batches
            for chunk in batch.groupby(["cell", "part", batch.bound.notna()])
        )
        current_block = None
        for (*block, is_query), group in groupby(chunks, key=lambda chunk: chunk[0]):
            if not is_query:
                rows = pd.concat(rows for _, rows in group)
                ids, vectors = rows.vec_id.to_numpy(), _to_matrix(rows.embedding)
                current_block, tree = block, KdTree(vectors @ self._projection)
            elif block == current_block:
                for _, queries in group:
                    results = [
                        self._nearest(query, tree, ids, vectors)
                        for query in queries.itertuples()
                    ]
                    columns = map(np.concatenate, zip(*results))
                    yield pd.DataFrame(
                        dict(zip(("query_id", "vec_id", "score"), columns))
                    )

    def _nearest(
        self, query, tree: KdTree, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        vector = np.asarray(query.embedding, np.float64)
        bound = query.bound
        point = vector @ self._projection
        best_ids, best_scores = ids[:0], np.empty(0)
        for candidates, projected_distances, frontier_distance in tree.nearest_first(
            point
        ):
            candidates = candidates[
                (projected_distances <= self._reach(point, bound))
                & (ids[candidates] != query.vec_id)
            ]
            diffs = vectors[candidates]
            diffs -= vector
            scores = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            if (in_range := scores <= bound).any():
                best_ids = np.append(best_ids, ids[candidates[in_range]])
                best_scores = np.append(best_scores, scores[in_range])
                order = np.lexsort((best_ids, best_scores))
                order = order[
                    np.sort(np.unique(best_ids[order], return_index=True)[1])
                ][: self._k]
                best_ids = best_ids[order]
                best_scores = best_scores[order]
                bound = best_scores[-1] if len(order) == self._k else bound
            if frontier_distance > self._reach(point, bound):
                break
        return np.full(len(best_ids), query.vec_id), best_ids, best_scores
