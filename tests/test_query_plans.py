"""Test physical plan properties that cannot be verified from results on small datasets."""

import re
from unittest import mock

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from curbline.analysis.summaries import preaggregate_facts
from curbline.cli import QUERIES
from curbline.plans.inputs import fact_rows
from curbline.settings import DEFAULT_SETTINGS
from curbline.sources.scratch import materialize


@pytest.fixture
def plans_of(spark, sample_data, capsys):
    """Return a function that captures the physical plans of a query's intermediate writes and final result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def capture_plans(name, **options):
        with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
            QUERIES[name](spark, str(sample_data / "sf0.001"), **options).explain(
                "formatted"
            )
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "headline_figures",
        "near_repeat_counts",
        "beat_community_crosswalk",
        "time_to_arrest",
    ],
)
def test_large_table_plans_use_only_equi_joins_and_no_python_udfs(
    plans_of, as_if_large, name
):
    plans = plans_of(name)
    assert "SortMergeJoin" in plans
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plans)


def test_nearest_street_prunes_columns_pushes_down_date_filter_and_projects_coordinates_once(
    plans_of,
):
    plans = plans_of("nearest_street")
    assert "GreaterThanOrEqual(date,2014-01-01" in plans
    assert "description" not in plans
    assert not re.search(r"Condition : .*(sinh|from_json)", plans, re.IGNORECASE)


def test_refresh_years_pushes_down_date_range_filter(plans_of):
    pushed_filters = [
        line
        for line in plans_of("refresh_years", years=[2019]).splitlines()
        if "PushedFilters" in line
    ]
    assert any(
        "GreaterThanOrEqual(date,2019-01-01" in line
        and "LessThan(date,2020-01-01" in line
        for line in pushed_filters
    )


def test_preaggregate_facts_uses_hash_aggregate_without_sort(
    spark, sample_data, capsys
):
    preaggregate_facts(
        materialize(fact_rows(spark, str(sample_data / "sf0.001"), DEFAULT_SETTINGS))
    ).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_top_n_applies_window_group_limit_before_shuffle(plans_of):
    assert re.search(r"row_number\(\), 200, Partial", plans_of("sample_per_year"))
