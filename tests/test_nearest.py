"""Test spatial distance joins against hand-computed cases and brute-force results."""

import numpy as np
import pytest

from curbline.operators.nearest import LineIndex
from curbline.operators.nearest_tiles import TiledLineIndex
from tests.helpers import assert_rows_equal, make_df, collect_rows


def build_line_index(spark, streets, **index_options):
    return LineIndex(
        make_df(
            spark, "shape_id long, lines_m array<array<array<double>>>", streets.items()
        ),
        **index_options,
    )


def make_points_df(spark, points):
    return make_df(
        spark,
        "point int, x double, y double",
        [(n, *point) for n, point in enumerate(points)],
    )


def compute_min_distances(lines, points):
    min_distances = np.full(len(points), np.inf)
    for line in map(np.array, lines):
        for a, b in zip(line, line[1:]):
            fraction = np.clip(
                (points - a) @ (b - a) / max((b - a) @ (b - a), 1e-300), 0, 1
            )
            min_distances = np.minimum(
                min_distances,
                np.linalg.norm(points - a - fraction[:, None] * (b - a), axis=1),
            )
    return min_distances


def generate_random_map():
    """Return random streets, query points and the brute-force distances between them.

    The map has one long diagonal and two distant street clusters, aligned to a 10 m grid so that ties are common.
    """
    rng = np.random.default_rng(3)

    def random_line(cluster_offset):
        start = rng.integers(0, 90, 2)
        steps = rng.integers(-9, 10, (rng.integers(2, 5), 2))
        return (cluster_offset + 10.0 * (start + steps.cumsum(0))).tolist()

    streets = {
        n: [random_line(n % 2 * 30_000) for _ in range(rng.integers(1, 3))]
        for n in range(120)
    }
    streets[999] = [[[-20_000.0, 5_000.0], [25_000.0, 60_000.0]]]
    points = np.concatenate(
        [5.0 * rng.integers(-20, 200, (500, 2)), rng.uniform(-90_000, 90_000, (150, 2))]
    )
    return (
        streets,
        points,
        {
            street_id: compute_min_distances(lines, points)
            for street_id, lines in streets.items()
        },
    )


def test_nearest_handles_ties_vertices_multipart_lines_and_distant_points(spark):
    streets = {
        1: [[[0, 0], [100, 0], [100, 100]]],
        2: [[[0, 0], [0, 100]], [[0, 500], [0, 600]]],
        3: [[[30, 300], [30, 300]]],
        4: None,
    }
    points = make_points_df(
        spark,
        [(50, 10), (10, 10), (-3, -4), (103, -4), (0, 300), (50_100, 0), (100, 100)],
    )
    assert collect_rows(
        build_line_index(spark, streets).nearest(points, snap=True).drop("x", "y")
    ) == [
        (0, 1, 10, 50, 0),
        (1, 1, 10, 10, 0),
        (1, 2, 10, 0, 10),
        (2, 1, 5, 0, 0),
        (2, 2, 5, 0, 0),
        (3, 1, 5, 100, 0),
        (4, 3, 30, 30, 300),
        (5, 1, 50_000, 100, 0),
        (6, 1, 0, 100, 100),
    ]


def test_nearest_keeps_ties_across_search_radius_boundary(spark):
    streets = {
        n: [[[-9, y], [9, y]]] for n, y in enumerate([40, -40.0000005, 40.00001])
    }
    matches = build_line_index(spark, streets, reach_m=40).nearest(
        make_points_df(spark, [(0, 0), (0, -0.0000002)])
    )
    assert collect_rows(matches, "point", "shape_id") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_nearest_handles_map_spanning_entire_utm_zone(spark):
    streets = {
        1: [[[-600_000, 0], [-599_900, 0]]],
        2: [[[500_000, 9_300_000], [1_400_000, 8_100_000]]],
    }
    points = make_points_df(
        spark,
        [
            (-599_950, 3),
            (-599_950, 4_000_000),
            (950_004, 8_700_003),
            (1_350_000, 9_000_000),
        ],
    )
    matches = build_line_index(spark, streets).nearest(points).drop("x", "y")
    assert_rows_equal(matches, [(0, 1, 3.0), (1, 1, 4e6), (2, 2, 5.0), (3, 2, 5e5)])


def test_nearest_returns_no_matches_for_empty_index(spark):
    assert (
        build_line_index(spark, {1: None})
        .nearest(make_points_df(spark, [(0, 0)]))
        .count()
        == 0
    )


def assert_nearest_matches_brute_force(spark, **index_options):
    streets, points, distances = generate_random_map()
    min_distances = np.min(list(distances.values()), axis=0)
    expected = [
        (int(n), street_id, d[n])
        for street_id, d in distances.items()
        for n in np.flatnonzero(d <= min_distances + 1e-6)
    ]
    assert len(expected) > len(points)
    assert_rows_equal(
        build_line_index(spark, streets, **index_options)
        .nearest(make_points_df(spark, points))
        .drop("x", "y"),
        expected,
    )


@pytest.mark.parametrize(("cell_m", "reach_m"), [(100, 40), (17, 0), (3000, 900)])
def test_nearest_matches_brute_force_at_any_cell_size(spark, cell_m, reach_m):
    assert_nearest_matches_brute_force(spark, cell_m=cell_m, reach_m=reach_m)


def test_nearest_matches_brute_force_without_broadcast_joins(spark, as_if_large):
    assert_nearest_matches_brute_force(spark)


def test_within_matches_brute_force(spark):
    streets, points, distances = generate_random_map()
    expected = [
        (int(n), street_id)
        for street_id, d in distances.items()
        for n in np.flatnonzero(d <= 123.4)
    ]
    assert_rows_equal(
        build_line_index(spark, streets)
        .within(make_points_df(spark, points), 123.4)
        .drop("x", "y"),
        expected,
    )


def test_persisted_tiled_index_matches_full_index(spark, tmp_path):
    streets, points, _ = generate_random_map()
    index = build_line_index(spark, streets)
    points = make_points_df(spark, points.tolist())
    TiledLineIndex.store(
        index,
        index.shape_ids().selectExpr("shape_id", "shape_id AS street"),
        str(tmp_path),
    )
    tiled_matches = TiledLineIndex(spark, str(tmp_path)).nearest_owners(points)
    assert_rows_equal(
        tiled_matches, index.nearest(points).withColumnRenamed("shape_id", "street")
    )
