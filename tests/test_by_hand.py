"""Tests for queries on small synthetic inputs, with expected values computed by hand independently of the SQL."""

import math
from collections import Counter
from datetime import date
from itertools import count

import pytest

from curbline.plans import audits, dashboard, maintenance, research, spatial
from tests.helpers import (
    GUN_POSSESSION,
    ROBBERY,
    assert_rows_equal,
    location_at,
    make_community,
    make_incident,
    to_datetime,
    collect_rows,
    make_street,
    update,
    make_withdrawal,
    write_tables,
)

HOMICIDE = {"primary_type": "HOMICIDE", "description": "FIRST DEGREE"}
# Six collinear street segments, connected end to end.
ROAD_SEGMENTS = [make_street(n, (100 * n, 0), (100 * n + 100, 0)) for n in range(6)]
_incident_ids = count(1000)


def make_street_incidents(street_id, num_incidents=1, day="2020-05-05", **fields):
    return [
        make_incident(
            next(_incident_ids),
            day,
            **{**location_at(100 * street_id + 50, 5), **fields},
        )
        for _ in range(num_incidents)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, incidents, **tables):
        default_tables = {
            "streets": ROAD_SEGMENTS,
            "communities": [make_community(1), make_community(2)],
        }
        return query(
            spark,
            write_tables(tmp_path, incidents=incidents, **default_tables | tables),
        )

    return run_query


def test_violence_concentration(run):
    incidents = (
        make_street_incidents(0, 3, **ROBBERY)
        + make_street_incidents(1, 3, **ROBBERY)
        + make_street_incidents(2, 2, **ROBBERY)
        + make_street_incidents(3, day="2021-01-01")
    )
    # Gini numerator: for counts 3, 3, 2, 0, 0, 0, the unordered pairwise differences sum to 2 * 1 + 6 * 3 + 3 * 2 = 26.
    expected = [
        (2020, 6, 8, 3, 1, 2, 2 * 26 / (2 * 6 * 8)),
        (2021, 6, 0, 0, None, None, None),
    ]
    assert_rows_equal(run(research.violence_concentration, incidents), expected)


def test_hotspot_scores(run):
    incidents = (
        make_street_incidents(0, 2, **ROBBERY)
        + make_street_incidents(2, 2, **ROBBERY)
        + make_street_incidents(10)
        + make_street_incidents(20)
        + make_street_incidents(30)
        + make_street_incidents(40)
    )
    # Cell counts 2, 2, 0, 0, 0, 0 have mean 2/3 and standard deviation sqrt(8/9).
    expected = 2 * [(2, 2, 4, math.sqrt(5), "hot")] + 4 * [
        (0, 1, 0, -math.sqrt(0.5), "none")
    ]
    assert_rows_equal(
        run(spatial.grid_hotspot_scores, incidents).drop("cell_x", "cell_y"), expected
    )


def test_kernel_density_for_two_incidents_at_cell_centre(run):
    cells = collect_rows(
        run(
            spatial.violent_density_surface,
            make_street_incidents(0, 2, **ROBBERY, **location_at(29.5, 73.2)),
        )
    )
    squared_distances = [
        (cell_x - 4573) ** 2 + (cell_y - 44279) ** 2 for cell_x, cell_y, _, _ in cells
    ]
    assert Counter(squared_distances) == {0: 1, 1: 4, 2: 4, 4: 4, 5: 8}
    densities = {0: 30.558, 1: 21.562, 2: 14.130, 4: 3.960, 5: 1.222}
    assert [cell[2:] for cell in cells] == [
        (2, pytest.approx(densities[dist_sq], abs=0.03))
        for dist_sq in squared_distances
    ]


def test_time_to_arrest(run):
    incidents = [make_incident(n, "2020-01-01", case_number=f"c{n} ") for n in range(5)]
    arrest_times = [
        (0, "2020-01-01T00:01"),
        (0, "2020-01-05"),
        (1, "2020-01-31"),
        (2, "2020-02-01"),
        (3, "2019-12-31"),
    ]
    arrests = [
        (n, f"C{case}", to_datetime(time))
        for n, (case, time) in enumerate(arrest_times)
    ]
    expected = [(2020, "THEFT", 5, 3, 2, 30 * 86_400, 31 * 86_400)]
    assert_rows_equal(
        run(research.time_to_arrest, incidents, arrests=arrests), expected
    )


def test_hotspot_corridors(run):
    intersection_incidents = make_street_incidents(
        0, arrest=True, community_area=2, **ROBBERY, **location_at(100, 0)
    )
    incidents = intersection_incidents + [
        row
        for n, num_incidents in enumerate([2, 2, 2, 3])
        for row in make_street_incidents(n, num_incidents, **ROBBERY)
    ]
    assert collect_rows(run(spatial.hot_corridors, incidents)) == [
        (0, 2, pytest.approx(200, abs=0.2), 5, 1, 2),
        (3, 1, pytest.approx(100, abs=0.1), 3, 0, 1),
    ]


def test_drop_funnel(run):
    incidents = (
        make_street_incidents(0, day=None)
        + make_street_incidents(0, day="2013-01-01", latitude=None)
        + make_street_incidents(0, 2, latitude=None, **ROBBERY)
    )
    incidents += make_street_incidents(
        0, longitude=-91.686565684, latitude=36.619446395, community_area=9
    )
    incidents += (
        make_street_incidents(1, community_area=9, **GUN_POSSESSION)
        + make_street_incidents(1)
        + make_street_incidents(0, **location_at(100, 0))
    )
    assert collect_rows(
        run(
            audits.incident_drop_funnel,
            incidents,
            streets=[ROAD_SEGMENTS[0], ROAD_SEGMENTS[1] | {"trans_id": None}],
        )
    ) == [
        (0, "no_date", 1, 0, 0),
        (2013, "out_of_range", 1, 0, 0),
        (2020, "counted", 1, 0, 0),
        (2020, "failed_geocode", 1, 0, 0),
        (2020, "no_community", 1, 0, 1),
        (2020, "no_point", 2, 2, 0),
        (2020, "no_segment_id", 1, 0, 0),
    ]


def test_year_to_date(run):
    incidents = make_street_incidents(
        0, 3, "2019-03-15T23:00", **ROBBERY
    ) + make_street_incidents(0, 1, "2019-01-01", arrest=True, **ROBBERY)
    incidents += make_street_incidents(
        0, 5, "2019-03-16", **ROBBERY
    ) + make_street_incidents(0, 1, "2020-03-15T01:00", arrest=True, **GUN_POSSESSION)
    expected = [
        (2019, "03-15", 4, 0, 1, 0, 25.0, None),
        (2020, "03-15", 0, 1, 0, 1, None, 100.0),
    ]
    assert_rows_equal(run(dashboard.year_to_date_totals, incidents), expected)


def test_neighborhood_summary_street_percentages(run):
    incidents = (
        make_street_incidents(0, 4, **ROBBERY)
        + make_street_incidents(1, arrest=True, **ROBBERY)
        + make_street_incidents(1, **GUN_POSSESSION)
        + make_street_incidents(2)
    )
    expected = [("AREA 1", 3, 7, 5, 1, 1, 1, 0, 33.33, 0.0, 66.67, 33.33)]
    assert_rows_equal(
        run(dashboard.neighborhood_summary, incidents).drop("comm_geom"), expected
    )


def test_segment_summary_keeps_first_non_null_case_number_of_any_length(run):
    case_numbers = ["", "\0é目", "fourteen bytes", "just over fourteen bytes", None]
    incidents = [
        row
        for n, case in enumerate(case_numbers)
        for row in make_street_incidents(n, case_number=None)
        + make_street_incidents(n, case_number=case)
    ]
    incidents += [
        row for n in range(4) for row in make_street_incidents(n, case_number="later")
    ]
    result = run(dashboard.segment_summary, incidents)
    assert collect_rows(result, "trans_id", "case_number") == [
        (str(n), case) for n, case in enumerate(case_numbers)
    ]


def test_arrest_rate_decomposition(run):
    start_incidents = make_street_incidents(
        0, 1, "2014-02-01", arrest=True, **ROBBERY
    ) + make_street_incidents(0, 1, "2014-02-01", **ROBBERY)
    start_incidents += make_street_incidents(
        0, 2, "2014-03-01", arrest=True, **HOMICIDE
    )
    end_incidents = make_street_incidents(
        0, 1, "2020-02-01", arrest=True, **ROBBERY
    ) + make_street_incidents(0, 3, "2020-02-01", **ROBBERY)
    # The arrest rate falls from 75% to 25%, so the four effects sum to -50 percentage points.
    assert_rows_equal(
        run(
            research.arrest_rate_decomposition,
            start_incidents
            + end_incidents
            + make_street_incidents(0, day="2023-01-01"),
        ),
        [
            ("AREA 1", "HOMICIDE", 2, 2, 0, 0, -50.0, 0.0),
            ("AREA 1", "ROBBERY", 2, 1, 4, 1, 18.75, -18.75),
        ],
    )


def test_violence_after_gun_arrests(run):
    gun_arrest = {"arrest": True, **GUN_POSSESSION}
    treated = (
        make_street_incidents(0, 1, "2020-07-09", **gun_arrest)
        + make_street_incidents(0, 1, "2020-07-10", **ROBBERY)
        + make_street_incidents(0, 1, "2021-01-31", **ROBBERY)
    )
    controls = (
        make_street_incidents(1, 1, "2020-01-01")
        + make_street_incidents(2, 3, "2020-08-01", **ROBBERY)
        + make_street_incidents(2, 1, "2020-09-01", **gun_arrest)
    )
    excluded = make_street_incidents(
        3, 1, "2020-01-05", **gun_arrest
    ) + make_street_incidents(3, 1, "2020-07-05", **gun_arrest)
    unmatched = make_street_incidents(
        4, 2, "2020-06-30", **ROBBERY
    ) + make_street_incidents(4, 1, "2020-07-01", **gun_arrest)
    assert collect_rows(
        run(
            research.violence_after_gun_arrests,
            treated + controls + excluded + unmatched,
        )
    ) == [
        ("AREA 1", "0", "2020-07", 0, 1, 2, 1.5, -0.5),
        ("AREA 1", "4", "2020-07", 2, 0, 0, None, None),
    ]


def test_monthly_totals_as_of_end_of_day(run):
    incidents = [make_incident(1, updated_on="2026-07-01T23:59:59", **ROBBERY)]
    updates = [
        update(5, 1, "2026-07-02T00:00", arrest=True, **ROBBERY),
        make_withdrawal(6, 1, "2026-07-03T08:00"),
    ]
    days = [date(2026, 6, 30), *(date(2026, 7, day) for day in (1, 2, 3))]
    result = run(
        lambda *args: maintenance.monthly_total_as_of(*args, days=days),
        incidents,
        incident_updates=updates,
    )
    assert collect_rows(result, "as_of", "year_month", "vi_ar") == [
        (days[1], "2020-05", 0.0),
        (days[2], "2020-05", 100.0),
    ]
