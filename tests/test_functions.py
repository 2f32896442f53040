"""Test column expressions against hand-computed values and independent reference implementations."""

import itertools
import math
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from curbline import OffenseRules, Settings, UtmZone, YearRange
from curbline.analysis.locations import located_incidents
from curbline.analysis.streets import explode_street_vertices
from curbline.functions import calendar, rates, text
from curbline.functions.offenses import OFFENSE_FLAGS, classify_offenses
from curbline.functions.projection import with_projected_point
from tests.helpers import (
    location_at,
    make_df,
    make_incident,
    position,
    collect_rows,
    session_settings,
    make_street,
)

# Each case is (primary_type, description, domestic, expected flags).
OFFENSE_CASES = [
    ("ROBBERY", "ARMED: HANDGUN", False, "is_gun is_violent is_robbery violent_gun"),
    ("HOMICIDE", "FIRST DEGREE", True, "is_violent is_homicide is_domestic"),
    (
        "ASSAULT",
        "AGGRAVATED: OTHER FIREARM",
        False,
        "is_gun is_agg_assault is_violent violent_gun",
    ),
    ("ASSAULT", "NON-AGGRAVATED", False, "is_agg_assault is_violent"),
    ("ASSAULT", "SIMPLE", True, "domestic_violence is_domestic"),
    ("BATTERY", "AGGRAVATED: HANDGUN", None, "is_gun"),
    ("CRIM SEXUAL ASSAULT", None, False, "crim_sex_offense is_violent"),
    ("CRIMINAL SEXUAL ASSAULT", "OTHER", False, ""),
    (
        "WEAPONS VIOLATION",
        "Possession of Firearm",
        False,
        "enforcement_driven is_gun gun_possession",
    ),
    ("OTHER OFFENSE", "GUN OFFENDER: DUTY TO REPORT", False, "is_gun gun_possession"),
    (
        "NARCOTICS",
        "MANU/DEL:CANNABIS 10GM OR LESS",
        False,
        "enforcement_driven simple_cannabis",
    ),
    ("NARCOTICS", "POSSESSION OF EQUIPMENT", False, "enforcement_driven"),
    ("THEFT", "FROM CONDOMINIUM", False, "domestic_battery domestic_violence is_theft"),
    ("MOTOR VEHICLE THEFT", "AUTOMOBILE", False, ""),
    ("BURGLARY", "FORCIBLE ENTRY", False, "is_burglary"),
    ("robbery ", None, None, ""),
    (None, None, None, ""),
]


def classify_cases(spark, cases, rules):
    rows = [
        make_incident(n, primary_type=case[0], description=case[1], domestic=case[2])
        for n, case in enumerate(cases)
    ]
    return (
        classify_offenses(make_df(spark, "incidents", rows), rules)
        .orderBy("incident_id")
        .collect()
    )


def test_offense_flags(spark):
    for row, (input_type, _, _, expected_flags) in zip(
        classify_cases(spark, OFFENSE_CASES, OffenseRules()), OFFENSE_CASES
    ):
        assert [
            flag for flag in OFFENSE_FLAGS if row[flag] != 0
        ] == expected_flags.split()
        assert row.primary_type == (
            "NARCOTICS-CANNABIS" if row.simple_cannabis else input_type
        )


def test_offense_rules_allow_empty_lists_and_special_characters(spark):
    rules = replace(OffenseRules(), gun_words=("o'gun\\", "%"), theft_types=())
    cases = [("THEFT", "AN O'GUN\\ SEEN", False), ("THEFT", "HANDGUN", False)]
    assert [
        (row.is_gun, row.is_theft) for row in classify_cases(spark, cases, rules)
    ] == [(1, 0), (0, 0)]


def test_segment_community_and_percent_rates(spark):
    counts = make_df(spark, "part long, whole long", [(0, 0), (1, 8), (2, 0), (23, 40)])
    rate_cols = [
        rate_fn("part", "whole")
        for rate_fn in (rates.segment_rate, rates.community_rate, rates.percent_rate)
    ]
    assert [tuple(row) for row in counts.select(rate_cols).collect()] == [
        (0.0, 0.0, None),
        (0.12, 0.125, 12.5),
        (math.inf, 0.0, math.inf),
        (0.57, 0.575, 57.5),
    ]


def test_rounding_matches_numpy_and_formatting_matches_python(spark):
    ratios = spark.range(40_000).selectExpr("(id DIV 200) / (id % 200 + 1) AS ratio")
    rounded = ratios.select(
        "ratio", rates.round_scaled(col("ratio"), 2), rates.format_one_decimal("ratio")
    )
    for ratio, two_decimals, one_decimal in rounded.collect():
        assert (two_decimals, one_decimal) == (np.round(ratio, 2), f"{ratio:.1f}")


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kathmandu"])
def test_calendar_keys_ignore_session_time_zone(spark, zone):
    in_dst_gap = datetime(2020, 3, 8, 2, 30, 0, 7)
    new_year = datetime(2021, 1, 1)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps = make_df(
            spark, "a timestamp_ntz, b timestamp_ntz", [(in_dst_gap, new_year)]
        )
        keys = timestamps.select(
            calendar.year_month("a"),
            calendar.epoch_day("a"),
            calendar.micros_since_midnight("a"),
            calendar.seconds_between("a", "b"),
            calendar.calendar_months_between("a", "b"),
            YearRange(2020, 2020).holds("b"),
            YearRange(2021, 2021).holds("b"),
        )
        assert tuple(keys.first()) == (
            "2020-03",
            18329,
            9_000_000_007,
            25_824_599,
            10,
            False,
            True,
        )


def test_parse_integer(spark):
    expected = {
        "8": 8,
        " 8.0 ": 8,
        "1e1": 10,
        "-0": 0,
        "8.5": None,
        "8d": None,
        "1e99": None,
        "NaN": None,
        "": None,
    }
    input_df = make_df(spark, "given string", [(value,) for value in expected])
    assert (
        dict(input_df.select("given", text.parse_integer("given")).collect())
        == expected
    )


def project_to_utm(spark, positions, zone=16):
    df = make_df(
        spark,
        "n int, longitude double, latitude double",
        [(n, *p) for n, p in enumerate(positions)],
    )
    return [
        row[1:]
        for row in collect_rows(with_projected_point(df, UtmZone(zone)), "n", "x", "y")
    ]


def compute_exact_transverse_mercator(longitude_offset, latitude):
    """Return the reference (easting, northing) by evaluating the meridian arc at a complex latitude.

    Uses Newton's method and quadrature instead of a series expansion.
    """
    flattening = 1 / 298.257222101
    e = math.sqrt(flattening * (2 - flattening))

    def isometric_latitude(phi):
        return np.arcsinh(np.tan(phi)) - e * np.arctanh(e * np.sin(phi))

    target = isometric_latitude(math.radians(latitude)) + 1j * math.radians(
        longitude_offset
    )
    phi = np.arctan(np.sinh(target))
    for _ in range(8):
        phi -= (
            (isometric_latitude(phi) - target)
            * (1 - (e * np.sin(phi)) ** 2)
            * np.cos(phi)
            / (1 - e**2)
        )
    nodes, weights = np.polynomial.legendre.leggauss(40)
    arc = (
        phi
        / 2
        * np.sum(weights * (1 - (e * np.sin(phi * (nodes + 1) / 2)) ** 2) ** -1.5)
    )
    arc_m = 0.9996 * 6378137 * (1 - e**2) * arc
    return 500_000 + arc_m.imag, arc_m.real


def test_projection_is_accurate_to_one_micrometre_across_zone(spark):
    positions = list(
        itertools.product((-97, -91.3, -87, -86.9, -77), (0, 12.5, 41.9, 70, 84))
    )
    for (longitude, latitude), point in zip(
        positions, project_to_utm(spark, positions)
    ):
        assert point == pytest.approx(
            compute_exact_transverse_mercator(longitude + 87, latitude), abs=1e-6, rel=0
        )


def test_zone_origin_projects_exactly(spark):
    assert (
        project_to_utm(spark, [(-87, 0)])
        == project_to_utm(spark, [(9, 0)], zone=32)
        == [(500_000, 0)]
    )


def test_missing_or_out_of_zone_coordinates_project_to_null(spark):
    missing = [(None, 40), (-87, None), (math.nan, 40)]
    out_of_zone = [(-87, math.inf), (-97.01, 40), (-87, -0.01), (-87, 84.01), (0, 0)]
    assert set(project_to_utm(spark, missing + out_of_zone)) == {(None, None)}


def test_vertex_and_point_projections_are_bitwise_identical(spark):
    coordinates = np.random.default_rng(1).uniform(-300_000, 300_000, (500, 2)).tolist()
    vertices = explode_street_vertices(
        make_df(spark, "streets", [make_street(1, *coordinates)])
    )
    points = project_to_utm(spark, [position(*xy) for xy in coordinates])
    assert [row[1:] for row in collect_rows(vertices, "vertex_no", "x", "y")] == points


def test_year_range_and_failed_geocodes_are_configurable(spark):
    failed_geocode = make_incident(2, longitude=-91.686565684, latitude=36.619446395)
    rows = [
        make_incident(1),
        failed_geocode,
        make_incident(3, "2013-01-01", **location_at(9, 9)),
    ]
    incidents = make_df(spark, "incidents", rows)
    ((incident_id, easting),) = collect_rows(
        located_incidents(incidents), "incident_id", "x"
    )
    assert incident_id == 1
    custom_settings = Settings(years=YearRange(2013, 2020), failed_geocodes=(easting,))
    assert collect_rows(
        located_incidents(incidents, custom_settings), "incident_id"
    ) == [(2,), (3,)]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Settings(ties="no"),
        lambda: Settings(gun_arrest_basis="x"),
        lambda: YearRange(5, 4),
        lambda: UtmZone(0),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
