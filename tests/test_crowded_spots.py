"""Tests for DBSCAN and space-time counts against all-pairs brute force, on dense clusters of distinct points."""

from datetime import datetime, timedelta

import numpy as np

from curbline.operators.density import find_density_clusters
from curbline.operators.spacetime import count_nearby_events
from tests.helpers import assert_rows_equal, make_df


def within(points, radius):
    return np.linalg.norm(points[:, None] - points[None], axis=2) <= radius


def sample_points_in_disc(rng, centre, radius, count):
    angles = rng.uniform(0, 2 * np.pi, count)
    radii = radius * np.sqrt(rng.uniform(size=count))
    return centre + np.column_stack([np.cos(angles), np.sin(angles)]) * radii[:, None]


def test_density_clusters(spark):
    """The gaps between the dense discs fall just inside or just outside the DBSCAN radius."""
    rng = np.random.default_rng(11)
    discs = [
        sample_points_in_disc(rng, centre, 10, 90)
        for centre in [(17, 17), (86, 17), (17, 88), (-33, -33), (134, -31)]
    ]
    points = np.concatenate(
        [
            *discs,
            rng.uniform(300, 900, (260, 2)),
            [(2000, 0), (2030, 40), (2060, 80.001)],
        ]
    )
    weights = np.concatenate([rng.choice([1, 1, 1, 3], len(points) - 3), [8, 2, 1]])
    ids = rng.permutation(len(points))

    adjacency = within(points, 50)
    is_core = adjacency @ weights >= 10
    cluster_ids = np.where(is_core, ids, np.inf)
    for _ in points:
        cluster_ids = np.where(adjacency & is_core, cluster_ids, np.inf).min(axis=1)
    roles = np.where(is_core, "core", np.where(cluster_ids < np.inf, "border", "noise"))
    assert set(roles) == {"core", "border", "noise"}
    assert 1 < len(set(cluster_ids[:450])) < len(discs)

    sites_df = make_df(
        spark,
        "site_id long, weight long, x double, y double",
        zip(ids, weights, *points.T),
    )
    expected = [
        (int(n), str(role), None if role == "noise" else int(c))
        for n, role, c in zip(ids, roles, cluster_ids)
    ]
    assert_rows_equal(
        find_density_clusters(sites_df, 50, 10).select(
            "site_id", "point_role", "cluster_id"
        ),
        expected,
    )


def test_nearby_events(spark):
    """Timestamps fall on a six-hour grid, so ties and gaps of exactly the window length are common."""
    rng = np.random.default_rng(12)
    points = np.concatenate(
        [
            sample_points_in_disc(rng, (30, 30), 25, 400),
            rng.uniform(-150, 150, (200, 2)),
            [(500, 0), (560, 80)],
        ]
    )
    hours = 6 * rng.integers(0, 24, len(points))
    event_counts = rng.integers(1, 4, len(points))
    hours[-2:] = [0, 48]

    def to_timestamp(hour):
        return datetime(2020, 3, 5, 2, 30) + timedelta(hours=int(hour))

    gaps = hours[None] - hours[:, None]
    follows = within(points, 100) & (gaps > 0) & (gaps <= 48)
    events = [
        (*point, to_timestamp(hour), int(n))
        for point, hour, n in zip(points, hours, event_counts)
    ]
    expected = [
        (
            *event,
            int(after @ event_counts),
            int(before @ event_counts),
            to_timestamp(hours[after].min()) if after.any() else None,
        )
        for event, after, before in zip(events, follows, follows.T)
    ]
    result = count_nearby_events(
        make_df(spark, "x double, y double, date timestamp_ntz, copies long", events),
        100,
        2,
    )
    assert_rows_equal(result, expected)
