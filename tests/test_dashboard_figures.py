"""Tests for dashboard summaries, time series and headline metrics against hand-computed values."""

import math

import pytest

from curbline import Settings
from curbline.analysis import series, summaries
from curbline.analysis.facts import FACT_SCHEMA, FactBuilder
from tests.helpers import (
    ARMED_ROBBERY,
    assert_rows_equal,
    location_at,
    make_community,
    make_df,
    make_incident,
    collect_rows,
    make_street,
)


def build_facts(spark, incidents, streets, settings):
    builder = FactBuilder(
        make_df(spark, "streets", streets),
        make_df(spark, "communities", [make_community(1)]),
        settings,
    )
    return builder.build(make_df(spark, "incidents", incidents))


def make_monthly_series(spark, totals):
    """Build a monthly series from per-month (violent incidents, possession incidents, violent arrests, gun arrests)."""
    schema = "year_month string, year int, " + ", ".join(
        f"{name} long" for name in series.TOTAL_COLUMNS
    )
    rows = [
        (year_month, int(year_month[:4]), *counts)
        for year_month, counts in totals.items()
    ]
    return series.with_arrest_rates(make_df(spark, schema, rows))


def test_armed_robbery_arrest_counts_as_possession_arrest_only_on_published_basis(
    spark,
):
    incidents = [
        make_incident(3, ward=3),
        make_incident(1, arrest=True, **ARMED_ROBBERY),
        make_incident(2, ward=7, case_number=None),
    ]
    facts = build_facts(spark, incidents, [make_street(1)], Settings())
    assert facts.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FACT_SCHEMA
    ]

    possession_settings = Settings(gun_arrest_basis="possession")
    assert collect_rows(
        summaries.segment_summary(facts), "gp_ar", "total_crimes", "ward"
    ) == [(math.inf, 2, 7)]
    assert collect_rows(
        summaries.segment_summary(facts, possession_settings), "gp_ar", "gun_arrests"
    ) == [(0, 1)]
    assert collect_rows(
        summaries.segment_month_summary(facts, possession_settings), "gun_poss_arrests"
    ) == [(0,)]
    assert collect_rows(summaries.summarize_community_streets(facts), "gp_ar") == [(0,)]
    assert collect_rows(series.compute_monthly_totals(facts), "gp_ar") == [(math.inf,)]
    assert collect_rows(
        series.compute_monthly_totals(facts, possession_settings), "gp_ar"
    ) == [(None,)]


@pytest.mark.parametrize(
    ("ties", "street_ids"), [("all", [(1,), (2,), (3,)]), ("first", [(3,)])]
)
def test_tie_policies(spark, ties, street_ids):
    streets = [
        make_street(1, trans_id=None),
        make_street(2, (0, 0), (0, 90), trans_id="9"),
        make_street(3, (0, 0), (0, -9), trans_id="10"),
    ]
    assert (
        collect_rows(
            build_facts(
                spark,
                [make_incident(1, **location_at(0, 0))],
                streets,
                Settings(ties=ties),
            ),
            "street_id",
        )
        == street_ids
    )


def test_rolling_averages_use_row_based_window_and_rounded_ratios(spark):
    arrests = {2014: (3, 1), 2015: (8, 1), 2019: (40, 23), 2020: (0, 5), 2023: (9, 9)}
    monthly = make_monthly_series(
        spark,
        {
            f"{year}-01": (50, 50, *arrest_counts)
            for year, arrest_counts in arrests.items()
        },
    )
    averages = series.compute_three_year_averages(monthly)
    assert collect_rows(averages) == [
        (2, 2019, 40, 23, 0.57, 17.0, 8.33, 0.34),
        (3, 2020, 0, 5, math.inf, 16.0, 9.67, None),
    ]


def test_year_over_year_requires_consecutive_years(spark):
    monthly = make_monthly_series(
        spark,
        {
            "2014-03": (200, 0, 20, 1),
            "2015-03": (250, 4, 50, 2),
            "2017-03": (1, 1, 1, 1),
        },
    )
    assert_rows_equal(
        series.compute_year_over_year(monthly).drop(
            "month", "vi_ar", "gp_ar", *series.TOTAL_COLUMNS
        ),
        [
            (2014, *[None] * 6),
            (2015, 50, 25.0, 4, None, 10.0, None),
            (2017, *[None] * 6),
        ],
    )


def test_pivot_distinguishes_missing_month_from_zero_count(spark):
    monthly = make_monthly_series(
        spark, {"2026-01": (5, 0, 0, 0), "2026-03": (0, 0, 0, 0)}
    )
    assert collect_rows(series.pivot_by_month(monthly, "total_violent_count")) == [
        (2026, 5, None, 0, *[None] * 9)
    ]


MONTHLY_TOTALS = {
    "2014-01": (200, 9, 37, 5),
    "2014-02": (200, 9, 13, 5),
    "2020-02": (3800, 9, 956, 2200),
    "2020-11": (200, 9, 24, 5),
    "2023-01": (1, 1, 1, 1),
}
