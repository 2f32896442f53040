"""Test block-partitioned graph algorithms against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from curbline.operators.graph import connected_components, hops_to_sources
from tests.helpers import assert_rows_equal, make_df

EDGE_SCHEMA = "a long, b long, place long"
MEMBERSHIP_SCHEMA = "member long, group long, place long"


def breadth_first_search(neighbours, sources):
    """Map each reachable node to (hop count, nearest source), breaking ties by smallest source ID."""
    visited, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        visited |= {node: (hops, source) for node, source in frontier.items()}
        candidates = sorted(
            (source, neighbour)
            for node, source in frontier.items()
            for neighbour in neighbours[node]
        )
        frontier, hops = {
            node: source for source, node in reversed(candidates) if node not in visited
        }, hops + 1
    return visited


@pytest.mark.parametrize("place_is_helpful", [True, False])
def test_connected_components_of_chain_star_and_random_edges_across_blocks(
    spark, as_if_large, place_is_helpful
):
    rng = random.Random(1)
    ids = [rng.randrange(-(2**62), 2**62) for _ in range(300)]
    pairs = list(zip(ids[:120], ids[1:121])) + [
        (ids[121], spoke) for spoke in ids[121:200]
    ]
    pairs += [tuple(rng.sample(ids[200:], 2)) for _ in range(50)] + pairs[:5]
    neighbours = defaultdict(set)
    for a, b in pairs:
        neighbours[a].add(b)
        neighbours[b].add(a)
    edges = [(a, b, n if place_is_helpful else 0) for n, (a, b) in enumerate(pairs)]
    expected = [
        (node, min(breadth_first_search(neighbours, [node]))) for node in neighbours
    ]
    assert_rows_equal(
        connected_components(make_df(spark, EDGE_SCHEMA, edges)), expected
    )


def test_hops_to_sources_across_blocks(spark, as_if_large):
    rng = random.Random(2)
    groups = [[n, n + 1] for n in range(90)] + [list(range(88, 180))]
    groups += [rng.sample(range(200, 230), 3) for _ in range(9)]
    neighbours = defaultdict(set)
    for group in groups:
        for member in group:
            neighbours[member].update(group)
    memberships = make_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [(member, n, n) for n, group in enumerate(groups) for member in group],
    )
    sources = [14, 4, 999]
    result = hops_to_sources(
        memberships, make_df(spark, "member long", [(source,) for source in sources])
    )
    assert_rows_equal(
        result,
        [
            (member, *hops_and_source)
            for member, hops_and_source in breadth_first_search(
                neighbours, sources
            ).items()
        ],
    )


def test_empty_graphs_and_no_sources(spark):
    assert connected_components(make_df(spark, EDGE_SCHEMA, [])).count() == 0
    memberships = make_df(spark, MEMBERSHIP_SCHEMA, [(1, 1, 1), (2, 1, 1)])
    assert hops_to_sources(memberships, make_df(spark, "member long", [])).count() == 0
    assert_rows_equal(
        hops_to_sources(
            make_df(spark, MEMBERSHIP_SCHEMA, []), make_df(spark, "member long", [(5,)])
        ),
        [(5, 0, 5)],
    )
