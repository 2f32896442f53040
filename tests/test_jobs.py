"""Test batch job output, idempotency and failure recovery."""

from datetime import date, datetime

import pytest

from curbline import Settings, YearRange
from curbline.analysis.facts import FactBuilder
from curbline.jobs.incident_store import IncidentHistory, IncidentStore
from curbline.jobs.incremental import create_district_year_counts
from curbline.jobs.street_matches import StreetMatchStore
from curbline.plans import matching
from curbline.plans.sql import load_definition
from curbline.sources.filesystem import SharedPath
from curbline.sources.tables import read_table, read_tables
from curbline.sources.versioned_table import CountTable
from tests.helpers import (
    GUN_POSSESSION,
    ROBBERY,
    Stop,
    assert_matches_sql,
    location_at,
    make_community,
    make_df,
    make_incident,
    collect_rows,
    fail_after_calls,
    make_street,
    update,
    make_withdrawal,
    write_csv,
    write_geojson,
    write_tables,
)

FOUR_YEAR_SETTINGS = Settings(years=YearRange(2018, 2021))


@pytest.fixture(scope="module")
def builder(spark):
    return FactBuilder(
        make_df(spark, "streets", [make_street(1)]),
        make_df(spark, "communities", [make_community(1)]),
        FOUR_YEAR_SETTINGS,
    )


def list_parquet_files(directory):
    return {path.name for path in directory.glob("*.parquet")}


@pytest.fixture
def downloads(tmp_path):
    source_dir = tmp_path / "source"
    for year in FOUR_YEAR_SETTINGS.years:
        rows = [
            make_incident(10 * year + n, f"{year}-02-03", arrest=n < 2, **ROBBERY)
            for n in range(3)
        ]
        rows.append(make_incident(year, f"{year}-02-09", arrest=True, **GUN_POSSESSION))
        write_csv(source_dir / f"incidents/{year}.csv", rows)
    write_csv(
        source_dir / "arrests/2020.csv",
        [{"arrest_id": n, "arrest_date": "2020-02-03T10:00:00"} for n in (2, 1)],
    )
    write_geojson(source_dir / "streets/streets.geojson", [make_street(1)])
    write_geojson(source_dir / "communities/areas.geojson", [make_community(1)])
    return source_dir


@pytest.mark.parametrize(
    ("limit", "ids"), [(1, [(2, 1999)]), (None, [(2, 1999), (5, None)])]
)
def test_sample_per_year_writes_rows_unchanged(spark, tmp_path, limit, ids):
    tables_dir = write_tables(
        tmp_path / "tables",
        incidents=[
            make_incident(5),
            make_incident(2, year=1999),
            make_incident(1, None),
        ],
    )
    assert matching.sample_per_year(
        spark, tables_dir, output=str(tmp_path), limit=limit
    ).count() == len(ids)
    assert (
        collect_rows(
            read_table(spark, str(tmp_path / "trial"), "incidents"),
            "incident_id",
            "year",
        )
        == ids
    )


def test_merge_is_order_independent_and_recovers_from_failure(
    spark, awkward_dir, tmp_path
):
    incidents, updates = read_tables(
        spark, awkward_dir, "incidents", "incident_updates"
    )
    IncidentStore(spark, str(tmp_path)).start_from(incidents)
    with fail_after_calls(SharedPath, "create_text"), pytest.raises(Stop):
        IncidentStore(spark, str(tmp_path)).merge(updates)
    for batch_filter in ("withdrawn OR update_id > 150", "update_id < 200", "true"):
        store = IncidentStore(spark, str(tmp_path))
        store.start_from(incidents)
        store.merge(updates.where(batch_filter))
    assert_matches_sql(
        store.current(), awkward_dir, load_definition("upsert_incident_updates")
    )


def test_history_handles_late_and_duplicate_updates_and_as_of_queries(spark, tmp_path):
    history = IncidentHistory(spark, str(tmp_path))
    history.start_from(
        make_df(spark, "incidents", [make_incident(1, updated_on="2024-01-01", ward=1)])
    )
    withdrawal = make_withdrawal(8, 1, "2026-01-01")
    history.record(make_df(spark, "incident_updates", [withdrawal]))
    history.record(
        make_df(
            spark, "incident_updates", [update(9, 1, "2025-01-01", ward=2), withdrawal]
        )
    )
    assert collect_rows(
        history.versions(), "version_no", "update_id", "valid_to", "is_current"
    ) == [
        (1, None, datetime(2025, 1, 1), False),
        (2, 9, datetime(2026, 1, 1), False),
        (3, 8, None, False),
    ]
    wards = [
        collect_rows(history.as_of(datetime(year, 1, 1)), "ward")
        for year in range(2023, 2027)
    ]
    assert wards == [[], [(1,)], [(2,)], []]


def test_incremental_counts_replay_changes_logged_before_failure(spark, tmp_path):
    snapshot = make_df(
        spark,
        "incidents",
        [make_incident(1, district=1, **ROBBERY), make_incident(2, district=2)],
    )

    def apply_updates(*updates):
        counts = create_district_year_counts(str(tmp_path), snapshot)
        counts.apply(make_df(spark, "incident_updates", updates))
        return collect_rows(
            counts.read(), "district", "incident_count", "violent_count"
        )

    with fail_after_calls(CountTable, "add"), pytest.raises(Stop):
        apply_updates(make_withdrawal(5, 1))
    assert apply_updates(update(6, 2, district=3, **ROBBERY)) == [(3, 1, 1)]
    assert apply_updates(
        update(4, 1, district=1), update(6, 2, district=3, **ROBBERY)
    ) == [(3, 1, 1)]


def make_edit_record(edit_id, row, withdrawn=False):
    return {"edit_id": edit_id, "withdrawn": withdrawn, **row}


def test_all_incidents_match_first_valid_street(spark, tmp_path):
    incidents = make_df(
        spark, "incidents", [make_incident(1), make_incident(2, **location_at(5000, 0))]
    )
    match_store = StreetMatchStore(spark, str(tmp_path))
    match_store.start_from(
        incidents, make_df(spark, "streets", [make_street(1, geometry=None)])
    )
    changes = match_store.apply_edits(
        make_df(spark, "street_edits", [make_edit_record(1, make_street(1))]), incidents
    )
    assert collect_rows(changes, "incident_id", "change_kind") == [
        (1, "gained"),
        (2, "gained"),
    ]


def test_street_edits_update_stored_matches(spark, tmp_path):
    locations = [(50, 10), (50, 505), (9000, 0), (50, -5)]
    incidents = make_df(
        spark,
        "incidents",
        [make_incident(n, **location_at(*xy)) for n, xy in enumerate(locations)],
    )
    match_store = StreetMatchStore(spark, str(tmp_path))
    match_store.start_from(
        incidents,
        make_df(
            spark, "streets", [make_street(1), make_street(2, (0, 500), (90, 500))]
        ),
    )

    edits = [
        make_edit_record(5, make_street(3, (0, 12), (900, 12))),
        make_edit_record(6, make_street(2, (0, 500), (90, 500), trans_id=None)),
    ]
    assert collect_rows(
        match_store.apply_edits(make_df(spark, "street_edits", edits), incidents)
    ) == [
        (0, 1, "lost", "1", None),
        (0, 3, "gained", None, "3"),
        (1, 2, "renumbered", "2", None),
        (2, 1, "lost", "1", None),
        (2, 3, "gained", None, "3"),
    ]
    stale_edits = make_df(
        spark,
        "street_edits",
        [*edits, make_edit_record(4, {"street_id": 3}, withdrawn=True)],
    )
    assert match_store.apply_edits(stale_edits, incidents).count() == 0
    assert collect_rows(
        match_store.of_incidents(incidents), "incident_id", "street_id"
    ) == [(0, 3), (1, 2), (2, 3), (3, 1)]
    assert collect_rows(match_store.streets(), "street_id", "trans_id") == [
        (1, "1"),
        (2, None),
        (3, "3"),
    ]
