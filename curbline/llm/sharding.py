"""Partition an ordered corpus into shards, minimizing the largest shard without splitting a group.

Spark computes each group's end offset with prefix sums. The capacity search never collects all of these offsets. It
solves a relaxation over a histogram that is exact near the shard boundaries and allows a boundary anywhere inside a
coarse bucket elsewhere. Spark refines the histogram whenever a boundary falls inside a coarse bucket. A solution whose
boundaries are all known group ends is optimal, since it is both feasible and optimal for the relaxation.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, md5, unhex

from curbline.llm.prefix_sums import with_prefix_sums
from curbline.llm.rows import join_results_deduplicated, row_key, unique_column_name
from curbline.operators.joins import count_by_key
from curbline.sources.scratch import materialize, materialize_with_metrics

# Each refinement splits the coarse buckets within _MARGIN group ends of a boundary into 2 ** _SPLIT_BITS sub-buckets.
_SPLIT_BITS = 8
_MARGIN = 64


def assign_shards(
    docs: DataFrame, shards: int, group_by: str = "text", row_overhead: int = 16
) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text plus `row_overhead`), `shard`, and `slot`, a 0-based row number per shard.

    Rows with the same `group_by` value form a group. Groups are ordered by hash, which also randomizes the corpus
    order. Each shard is a contiguous range of whole groups, chosen to minimize the size of the largest shard.
    Subject to that capacity, each boundary splits the remaining data as evenly as possible. Shards are empty only if
    there are fewer groups than shards.

    A null text counts as zero bytes, and null values form one group. Within a group, rows are ordered by `doc_id`,
    nulls last, and each duplicate row gets its own slot.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be at least 1")
    size = expr(f"coalesce(octet_length(text), 0) + {row_overhead}L")
    group_hash = coalesce(unhex(md5(col(group_by).cast("string"))), lit(b""))
    row_sizes = docs.select(
        row_key(docs.columns).alias("doc"),
        group_hash.alias("digest"),
        size.alias("size"),
    )
    sum_exprs = {"start": "size * copies", "position": "copies"}
    offsets = materialize(
        with_prefix_sums(
            count_by_key(row_sizes, row_sizes.columns), sum_exprs, ["digest", "doc"]
        )
    )
    boundaries = compute_shard_boundaries(
        offsets.groupBy("digest").agg(expr("max(start + size * copies) AS end")), shards
    )

    sharded = _assign_shards(offsets, boundaries)
    first_positions = sharded.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    slots = sharded.join(broadcast(first_positions), "shard").selectExpr(
        "doc", "copies", "shard", "position - first_position AS slot"
    )
    result_col = unique_column_name(docs, "found")
    return (
        join_results_deduplicated(docs, slots, result_col, row_key(docs.columns))
        .withColumns({"size": size, "shard": col(f"{result_col}.shard")})
        .withColumn(
            "slot",
            expr(
                f"explode(sequence({result_col}.slot, {result_col}.slot + {result_col}.copies - 1))"
            ),
        )
        .drop(result_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order yields slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")


def _assign_shards(offsets: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Map each `start` offset to its shard with a binned range join, broadcasting at most two rows per shard."""
    bin_width = boundaries[-1] // len(boundaries) + 1
    boundaries_df = offsets.sparkSession.range(1).selectExpr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)}) AS cuts"
    )
    lookup = (
        boundaries_df.selectExpr("cuts", "posexplode(cuts) AS (shard, high)")
        .selectExpr("shard", "coalesce(get(cuts, shard - 1), 0) AS low", "high")
        .where("low < high")
        .selectExpr(
            "*",
            f"explode(sequence(low DIV {bin_width}, (high - 1) DIV {bin_width})) AS zone",
        )
    )
    return offsets.join(
        broadcast(lookup),
        expr(f"start DIV {bin_width} = zone AND start >= low AND start < high"),
    )


def compute_shard_boundaries(groups: DataFrame, shards: int) -> list[int]:
    """Return the end offset of each shard, given the distinct, positive `end` offsets of the groups."""
    end_offsets, metrics = materialize_with_metrics(
        groups.select("end"), total="coalesce(max(end), 0)"
    )
    if not metrics["total"]:
        return [0] * shards
    buckets = to_split = {
        _OffsetBucket(
            1, metrics["total"], metrics["rows"], metrics["total"].bit_length()
        )
    }
    while to_split:
        buckets = (buckets - to_split) | _split_buckets(end_offsets, to_split)
        candidates = _BoundaryCandidates(buckets)
        boundaries = candidates.even_cuts(shards, candidates.least_capacity(shards))
        to_split = (
            candidates.coarse_cells_near(boundaries)
            if any(map(candidates.is_assumed, boundaries))
            else set()
        )
    return boundaries


class _OffsetBucket(NamedTuple):
    """The minimum, maximum and count of the group end offsets that differ only in their lowest `bits` bits."""

    first: int
    last: int
    ends: int
    bits: int

    @property
    def is_coarse(self) -> bool:
        return self.ends > 2


def _split_buckets(
    end_offsets: DataFrame, buckets: Collection[_OffsetBucket]
) -> set[_OffsetBucket]:
    when_clauses = []
    for bits in {bucket.bits for bucket in buckets}:
        prefixes = ", ".join(
            f"{bucket.first >> bits}L" for bucket in buckets if bucket.bits == bits
        )
        when_clauses.append(
            f"WHEN shiftright(`end`, {bits}) IN ({prefixes}) THEN {max(bits - _SPLIT_BITS, 0)}"
        )
    sub_buckets = (
        end_offsets.withColumn("bits", expr(f"CASE {' '.join(when_clauses)} END"))
        .where("bits IS NOT NULL")
        .groupBy("bits", expr("shiftright(`end`, bits)"))
        .agg(
            F.min("end").alias("first"),
            F.max("end").alias("last"),
            count("*").alias("ends"),
        )
    )
    return {
        _OffsetBucket(*row)
        for row in sub_buckets.select(*_OffsetBucket._fields).collect()
    }


class _BoundaryCandidates:
    """Candidate shard boundaries: the known group end offsets, plus every offset inside a coarse bucket."""

    def __init__(self, buckets: Collection[_OffsetBucket]) -> None:
        self._cells = [_OffsetBucket(0, 0, 1, 0), *sorted(buckets)]
        self._firsts = [bucket.first for bucket in self._cells]
        self._lasts = [bucket.last for bucket in self._cells]
        self._total = self._lasts[-1]

    def _at_or_before(self, offset: int) -> int:
        bucket = self._cells[bisect_right(self._firsts, offset) - 1]
        if offset >= bucket.last:
            return bucket.last
        return offset if bucket.is_coarse else bucket.first

    def _at_or_after(self, offset: int) -> int:
        bucket = self._cells[bisect_left(self._lasts, offset)]
        if offset <= bucket.first:
            return bucket.first
        return offset if bucket.is_coarse else bucket.last

    def is_assumed(self, boundary: int) -> bool:
        bucket = self._cells[bisect_left(self._lasts, boundary)]
        return bucket.first < boundary < bucket.last

    def least_capacity(self, shards: int) -> int:
        """Binary search for the smallest capacity at which greedy packing fits all groups into the shards."""

        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(shards):
                offset = self._at_or_before(offset + capacity)
            return offset == self._total

        return bisect_left(range(self._total + 1), True, key=is_feasible)

    def even_cuts(self, shards: int, capacity: int) -> list[int]:
        # Backward pass: each boundary's lower bound lets the rest fit, and its upper bound leaves a group per shard.
        lower_bounds = [self._total]
        upper_bounds = [self._total]
        for _ in range(shards - 1):
            lower_bounds.append(self._at_or_after(lower_bounds[-1] - capacity))
            upper_bounds.append(self._at_or_before(max(upper_bounds[-1] - 1, 0)))

        groups = [
            (curr.first - prev.last, curr.first) for prev, curr in pairwise(self._cells)
        ]
        groups += [
            (bucket.last - bucket.first, bucket.last)
            for bucket in self._cells
            if bucket.ends == 2
        ]
        oversized = [(size, end) for size, end in groups if size * shards > self._total]

        boundaries, offset = [], 0
        for shards_left in range(shards, 0, -1):
            low = max(
                lower_bounds[shards_left - 1],
                self._at_or_after(min(offset + 1, self._total)),
            )
            high = min(
                self._at_or_before(offset + capacity),
                max(upper_bounds[shards_left - 1], low),
            )
            # Reserve a shard for each group larger than the mean shard size, and split the rest evenly.
            remaining_oversized = [size for size, end in oversized if end > offset]
            target_size = (self._total - offset - sum(remaining_oversized)) // max(
                shards_left - len(remaining_oversized), 1
            )
            target = min(max(offset + target_size, low), high)
            before = self._at_or_before(target)
            after = self._at_or_after(target)
            offset = before if target - before <= after - target else after
            boundaries.append(offset)
        return boundaries

    def coarse_cells_near(self, boundaries: Sequence[int]) -> set[_OffsetBucket]:
        cumulative_counts = list(accumulate(bucket.ends for bucket in self._cells))
        nearby: set[_OffsetBucket] = set()
        for boundary in boundaries:
            index = bisect_left(self._lasts, boundary)
            start = bisect_left(
                cumulative_counts,
                cumulative_counts[index] - self._cells[index].ends - _MARGIN,
            )
            nearby.update(
                self._cells[
                    start : bisect_left(
                        cumulative_counts, cumulative_counts[index] + _MARGIN
                    )
                    + 1
                ]
            )
        return {bucket for bucket in nearby if bucket.is_coarse}
