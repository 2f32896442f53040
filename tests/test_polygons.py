"""Test point-in-polygon and overlay against hand-computed cases and a reference polygon clipper."""

import json

import numpy as np
import pytest

from curbline.analysis.areas import (
    beat_community_crosswalk,
    parse_community_areas,
    parse_police_beats,
)
from curbline.operators.outlines import build_outline_fragments
from curbline.operators.overlay import compute_overlap_areas
from curbline.operators.polygons import find_covering_shapes
from curbline.plans import spatial
from tests.helpers import assert_rows_equal, make_box_ring, make_df, collect_rows

SHAPE_SCHEMA = "shape_id long, polygons array<array<array<array<double>>>>"


def test_point_in_polygon_handles_boundaries_holes_islands_and_concavities(spark):
    concave_ring = [(0, 0), (10, 0), (10, 10), (5, 5), (0, 10)]
    shapes = {
        1: [[concave_ring, make_box_ring(1, 1, 4, 4)], [make_box_ring(2, 2, 3, 3)]],
        2: [[make_box_ring(10, 0, 5000, 10)[::-1]]],
        3: None,
        4: [[], [[]]],
    }
    expected_ids_by_point = {
        (7, 2): [1],
        (0, 0): [1],
        (7.5, 7.5): [1],
        (2, 5): [1],
        (1, 2): [1],
        (2.5, 2.5): [1],
        (10, 5): [1, 2],
        (4000, 10): [2],
        (1.5, 1.5): [],
        (5, 8): [],
        (5, 10): [],
        (-1, 0): [],
    }
    points_df = make_df(
        spark, "longitude double, latitude double", expected_ids_by_point
    )
    result_df = find_covering_shapes(
        points_df, make_df(spark, SHAPE_SCHEMA, shapes.items()), "shape_id"
    )
    assert set(collect_rows(result_df)) == {
        (*point, shape_id)
        for point, ids in expected_ids_by_point.items()
        for shape_id in ids
    }


def compute_overlay(spark, first_layer, second_layer, degrees=0):
    """Rotate both layers by `degrees` and return the shape pairs with a non-negligible overlap area."""
    cosine = np.cos(np.radians(degrees))
    sine = np.sin(np.radians(degrees))

    def rotate(polygons):
        return [
            [
                (np.array(ring) @ [[cosine, sine], [-sine, cosine]]).tolist()
                for ring in rings
            ]
            for rings in polygons
        ]

    layers = (
        make_df(
            spark, SHAPE_SCHEMA, [(n, rotate(shape)) for n, shape in shapes.items()]
        )
        for shapes in (first_layer, second_layer)
    )
    return compute_overlap_areas(*layers).where("overlap > 1e-6")


@pytest.mark.parametrize("degrees", [0, 1, 45, 90])
def test_overlay_handles_holes_overlapping_parts_shared_edges_and_self_intersections(
    spark, degrees
):
    first_layer = {
        1: [[make_box_ring(0, 0, 10, 10), make_box_ring(4, 4, 6, 6)]],
        2: [[make_box_ring(0, 0, 10, 10)[::-1]], [make_box_ring(6, 1, 8, 3)]],
        3: [[make_box_ring(-5, 0, 5, 10)]],
        4: [[[(5, 0), (7, 2), (9, 0), (9, 4), (7, 2), (5, 4)]]],
        5: [[[(5, 0), (9, 4), (9, 0), (5, 4)]]],
        6: [[[(5, 0), (7, 2), (9, 4), (9, 0), (7, 2), (5, 4)]]],
        8: [[make_box_ring(0, 0, 10, 10)], [make_box_ring(5, 5, 15, 15)]],
        9: [
            [make_box_ring(0, 0, 10, 10)],
            [make_box_ring(10, 2, 12, 4)],
            [make_box_ring(0, 0, 10, 10)[::-1]],
            [make_box_ring(8, 0, 14, 1)],
        ],
        10: [[make_box_ring(0, 0, 10, 10), make_box_ring(8, 4, 12, 6)]],
        11: [[make_box_ring(0, 0, 10, 10), [(8, 5), (10, 4), (12, 5), (10, 6)]]],
        12: [
            [
                make_box_ring(0, 0, 10, 10),
                [(10, 5), (8, 4), (8, 6)],
                make_box_ring(1, 1, 4, 4),
            ],
            [make_box_ring(2, 2, 6, 3)],
        ],
    }
    expected_areas = {
        1: (96, 48),
        2: (100, 50),
        4: (8, 8),
        8: (175, 75),
        9: (108, 58),
        12: (91, 48),
    }
    expected = [
        (n, 7, float(area), 200.0, float(overlap))
        for n, (area, overlap) in expected_areas.items()
    ]
    assert_rows_equal(
        compute_overlay(
            spark, first_layer, {7: [[make_box_ring(5, 0, 25, 10)]]}, degrees
        ),
        expected,
    )


@pytest.mark.parametrize("degrees", [0, 33])
def test_overlay_of_random_box_unions_matches_raster_cell_counts(spark, degrees):
    rng = np.random.default_rng(6)

    def make_random_box_union():
        mask, polygons = np.zeros((12, 12), bool), []
        for west, south, width, height in rng.integers([0, 0, 1, 1], 7, (5, 4)):
            mask[west : west + width, south : south + height] = True
            polygons.append([make_box_ring(west, south, west + width, south + height)])
        return mask, polygons

    first_shapes, second_shapes = (
        [make_random_box_union() for _ in range(count)] for count in (30, 3)
    )
    expected = [
        (
            i,
            j,
            float(first_mask.sum()),
            float(second_mask.sum()),
            float((first_mask & second_mask).sum()),
        )
        for i, (first_mask, _) in enumerate(first_shapes)
        for j, (second_mask, _) in enumerate(second_shapes)
    ]
    layers = (
        {n: polygons for n, (_, polygons) in enumerate(shapes)}
        for shapes in (first_shapes, second_shapes)
    )
    assert_rows_equal(
        compute_overlay(spark, *layers, degrees),
        [pair for pair in expected if pair[-1]],
    )


@pytest.mark.parametrize("vertices", [1000, 4000])
def test_jagged_ring_edges_are_not_split(spark, vertices):
    angles = np.arange(vertices) * 2 * np.pi / vertices
    radii = np.random.default_rng(7).uniform(900, 1000, vertices)
    ring = np.column_stack([radii * np.cos(angles), radii * np.sin(angles)]).tolist()
    fragments_df = build_outline_fragments(
        make_df(spark, f"layer string, {SHAPE_SCHEMA}", [("first", 1, [[ring]])])
    )
    assert collect_rows(fragments_df.selectExpr("count(*)", "bool_or(crossed)")) == [
        (vertices, False)
    ]


def test_overlay_handles_widely_separated_slivers(spark):
    slivers = {
        1: [
            [make_box_ring(0, 0, 0.01, 100)],
            [make_box_ring(900_000, 0, 900_000.01, 100)],
        ]
    }
    assert_rows_equal(
        compute_overlay(spark, slivers, {2: [[make_box_ring(0, 0, 1_000_000, 50)]]}),
        [(1, 2, 2.0, 5e7, 1.0)],
    )


def cross_product(a, b):
    return a[0] * b[1] - a[1] * b[0]


def get_ring_edges(ring):
    return zip(ring, [*ring[1:], *ring[:1]])


def compute_signed_area(ring):
    return sum(cross_product(a, b) for a, b in get_ring_edges(ring)) / 2


def clip_ring(ring, convex_ring):
    """Clip `ring` to a counterclockwise convex ring using the Sutherland-Hodgman algorithm."""
    for a, b in get_ring_edges(convex_ring):
        clipped = []
        for p, q in get_ring_edges(ring):
            p_side = cross_product(b - a, p - a)
            q_side = cross_product(b - a, q - a)
            if p_side >= 0:
                clipped.append(p)
            if p_side * q_side < 0:
                clipped.append(p + (q - p) * p_side / (p_side - q_side))
        ring = clipped
    return ring


def test_overlay_of_mixed_size_star_polygons_matches_reference_clipping(spark):
    rng = np.random.default_rng(5)

    def make_random_star():
        angles = (np.arange(9) + rng.uniform(0, 0.9, 9)) * 2 * np.pi / 9
        center = rng.uniform(-150, 150, 2)
        radii = rng.uniform(0.3, 1, 9) * rng.choice([8, 60, 400])
        return center, list(
            center + np.column_stack([np.cos(angles), np.sin(angles)]) * radii[:, None]
        )

    first_stars, second_stars = (
        [make_random_star() for _ in range(14)] for _ in range(2)
    )
    expected = [
        (
            i,
            j,
            compute_signed_area(first_ring),
            compute_signed_area(second_ring),
            sum(
                compute_signed_area(clip_ring(first_ring, [center, a, b]))
                for a, b in get_ring_edges(second_ring)
            ),
        )
        for i, (_, first_ring) in enumerate(first_stars)
        for j, (center, second_ring) in enumerate(second_stars)
    ]
    layers = (
        {n: [[np.array(ring).tolist()]] for n, (_, ring) in enumerate(stars)}
        for stars in (first_stars, second_stars)
    )
    assert_rows_equal(
        compute_overlay(spark, *layers), [pair for pair in expected if pair[-1] > 1e-6]
    )


def test_crosswalk_shares_sum_to_one_when_beats_tile_communities(spark, sample_data):
    crosswalk = spatial.beat_community_crosswalk(
        spark, str(sample_data / "sf0.01")
    ).toPandas()
    for id_col, share_col in (
        ("beat_id", "beat_share"),
        ("area_id", "community_share"),
    ):
        totals = crosswalk.groupby(id_col)[share_col].sum()
        assert totals.max() < 1.001
        assert totals.median() == pytest.approx(1, abs=1e-6)
