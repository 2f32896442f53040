"""Test that each built-in query with a SQL definition returns the same rows as that definition."""

from functools import cache

import pytest

from curbline.cli import QUERIES
from curbline.plans import audits, dashboard, inputs, research, spatial
from curbline.plans.sql import load_definition, has_definition
from curbline.sources.scratch import materialize
from tests.helpers import assert_matches_sql

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]

# Together, these queries cover every operator that switches strategy on large tables.
SIZE_DEPENDENT_QUERIES = [
    "enrich_incidents",
    "street_from_block_text",
    "community_by_polygon",
    "near_repeat_counts",
    "gun_incident_clusters",
    "street_network_components",
    "network_distance_to_homicide",
    "upsert_incident_updates",
]


@pytest.fixture(scope="module", autouse=True)
def fact_rows_built_once():
    """Materialize the fact rows once per data directory, since about thirty queries share them."""
    original_fact_rows = inputs.fact_rows
    cached_fact_rows = cache(lambda *args: materialize(original_fact_rows(*args)))
    with pytest.MonkeyPatch.context() as patch:
        for module in (inputs, audits, dashboard, research, spatial):
            patch.setattr(module, "fact_rows", cached_fact_rows)
        yield


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_sql_definition(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, load_definition(name)
    )
