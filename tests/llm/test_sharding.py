"""Tests for sharding against an exhaustive search for the optimal partitioning."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import pyarrow.parquet as pq
import pytest

from curbline.llm import queries
from curbline.llm.sharding import assign_shards, compute_shard_boundaries, write_shards
from tests.helpers import make_df, collect_rows
from tests.llm.made_up import make_documents


def shard_sizes(spark, sizes, num_shards):
    end_offsets = list(accumulate(sizes))
    boundaries = compute_shard_boundaries(
        make_df(spark, "`end` long", [(end,) for end in end_offsets]), num_shards
    )
    assert (
        len(boundaries) == num_shards
        and set(boundaries) <= set(end_offsets)
        and boundaries == sorted(boundaries)
        and boundaries[-1] == end_offsets[-1]
    )
    return [high - low for low, high in pairwise([0, *boundaries])]


def greedy_shard_count(sizes, capacity):
    count, current_size = 1, 0
    for size in sizes:
        count, current_size = (
            (count + 1, size)
            if current_size + size > capacity
            else (count, current_size + size)
        )
    return count


@pytest.mark.parametrize("seed", range(4))
def test_minimizes_max_shard_size(spark, seed):
    sizes = random.Random(seed).choices(range(1, 300), k=14)
    end_offsets = list(accumulate(sizes))
    optimal_max_size = min(
        max(b - a for a, b in pairwise([0, *boundaries, end_offsets[-1]]))
        for boundaries in combinations(end_offsets, 3)
    )
    assert max(shard_sizes(spark, sizes, 4)) == optimal_max_size


def test_finds_exact_optimum_for_many_groups(spark):
    rng = random.Random(5)
    sizes = [16 + int(rng.lognormvariate(7, 1.2)) for _ in range(200_000)]
    capacity = max(shard_sizes(spark, sizes, 40))
    assert (
        greedy_shard_count(sizes, capacity)
        <= 40
        < greedy_shard_count(sizes, capacity - 1)
    )


def test_skewed_group_sizes_do_not_cause_empty_shards(spark):
    assert shard_sizes(spark, [1000] + [10] * 30, 4) == [1000, 100, 100, 100]
    assert shard_sizes(spark, [10] * 30 + [1000], 4) == [100, 100, 100, 1000]
    assert shard_sizes(spark, [10] * 20 + [1000] + [10] * 10, 4) == [
        100,
        100,
        1000,
        100,
    ]
    assert shard_sizes(spark, [1, 1, 1, 9, 9], 5) == [1, 1, 1, 9, 9]
    assert shard_sizes(spark, [1, 1, 4, 4, 9], 5) == [1, 1, 4, 4, 9]
    assert shard_sizes(spark, [5, 7], 4) == [5, 7, 0, 0]


def assert_valid_layout(rows):
    """Assert that (shard, slot, group key) rows have contiguous slots and one shard per group; return the shard ids."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for shard, slot, group_key in rows:
        slots_by_shard[shard].append(slot)
        shards_by_group[group_key].add(shard)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sorted(slots_by_shard)


def test_edge_case_rows_round_trip_through_parquet(spark, as_if_large, tmp_path):
    rows = [(n, f"text {n}" * (n % 9)) for n in range(200)] + [
        (n, "hot") for n in range(200, 300)
    ]
    rows += [
        (None, "é"),
        (300, None),
        (301, None),
        (302, "twice"),
        (302, "twice"),
        (303, "long " * 400),
    ]
    docs = make_documents(spark, rows)
    sharded_df = assign_shards(docs, 5)
    assert assert_valid_layout(
        collect_rows(sharded_df, "shard", "slot", "text")
    ) == list(range(5))
    assert collect_rows(sharded_df.where("doc_id IS NULL OR text IS NULL"), "size") == [
        (16,),
        (16,),
        (18,),
    ]

    write_shards(sharded_df, str(tmp_path / "out"))
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "text"
    ) == collect_rows(docs)
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_query_on_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    documents = collect_rows(
        queries.read(spark, data_dir, "documents"), "doc_id", "text"
    )
    result = queries.shard_assignment(spark, data_dir)
    expected = [
        (n, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for n, text in documents
    ]
    assert (
        collect_rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert assert_valid_layout(
        collect_rows(result, "shard", "slot", "text_crc32")
    ) == list(range(40))
