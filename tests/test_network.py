"""Test adjacent-street counts against brute-force results on networks with high-degree junctions."""

import random

import pytest

from curbline.analysis import network
from tests.helpers import assert_rows_equal, make_df, make_street


def assert_touching_counts(spark, polylines):
    streets = make_df(
        spark,
        "streets",
        [make_street(street_id, *line) for street_id, line in enumerate(polylines)],
    )
    expected = [
        (n, sum(not set(line).isdisjoint(other) for other in polylines) - 1)
        for n, line in enumerate(polylines)
    ]
    assert_rows_equal(
        network.find_network_components(streets).select(
            "street_id", "touching_streets"
        ),
        expected,
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_streets_sharing_multiple_junctions_are_counted_once(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(3)
    hubs = [(100 * n, 0) for n in range(8)]
    minor_junctions = [(50 * n, 300) for n in range(70)]
    polylines = [
        [*rng.sample(hubs, rng.randrange(4)), *rng.sample(minor_junctions, 2)]
        for _ in range(160)
    ]
    assert_touching_counts(spark, polylines + [[hubs[0], hubs[1]]] * 70)


def test_hub_connected_to_many_hubs_avoids_join_explosion(spark, monkeypatch):
    join_row_counts = []
    original_spread_join = network.spread_join

    def spy_spread_join(*args):
        joined = original_spread_join(*args)
        join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(network, "spread_join", spy_spread_join)
    spokes = [[(0, 0), (100 * n, 500)] for n in range(30)]
    assert_touching_counts(spark, spokes * (network.MAX_PAIRED_STREETS + 1))
    assert join_row_counts == [len(spokes) + 1]
