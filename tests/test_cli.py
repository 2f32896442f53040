"""Tests for the CLI, run in-process against the shared test Spark session."""

from datetime import date

import pytest

from curbline.cli import main
from tests.helpers import (
    GUN_POSSESSION,
    ROBBERY,
    make_community,
    make_incident,
    collect_rows,
    make_street,
    write_csv,
    write_geojson,
    write_rows,
    write_tables,
)

THIS_YEAR = date.today().year
RAW_INPUT_ARGS = ["--derive-ids", "--rename=occurred_at=date"]


@pytest.fixture
def unkeyed(tmp_path):
    """Write raw source files without ids: three robberies (two identical) and one gun arrest in January of this year."""

    def to_raw_record(row):
        return {
            "occurred_at" if name == "date" else name: value
            for name, value in list(row.items())[1:]
        }

    day = f"{THIS_YEAR}-01-03"
    incidents = 2 * [make_incident(1, day, **ROBBERY)]
    incidents += [
        make_incident(2, day, arrest=True, **ROBBERY),
        make_incident(3, day, arrest=True, **GUN_POSSESSION),
    ]
    write_csv(tmp_path / "source/incidents/a.csv", list(map(to_raw_record, incidents)))
    write_csv(tmp_path / "source/arrests/a.csv", [{"arrest_date": f"{day}T10:00:00"}])
    write_geojson(
        tmp_path / "source/streets/a.geojson", [to_raw_record(make_street(1))]
    )
    write_geojson(
        tmp_path / "source/communities/a.geojson", [to_raw_record(make_community(1))]
    )
    return tmp_path / "source"


def test_loads_and_queries_files_without_ids(spark, unkeyed, tmp_path, capsys):
    for kind, table in (
        ("incidents", "incidents"),
        ("streets", "streets"),
        ("community_area", "communities"),
    ):
        assert (
            main(
                [
                    "load",
                    kind,
                    str(unkeyed / table),
                    str(tmp_path / "tables" / table),
                    *RAW_INPUT_ARGS,
                ]
            )
            == 0
        )
    assert "4 records loaded, 0 quarantined, 0 out of range" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "monthly_total",
                str(tmp_path / "tables"),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    expected = (0, f"{THIS_YEAR}-01", THIS_YEAR, 3, 1, 1, 1, 33.33, 100.0)
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "results/monthly_total"))
    ) == [expected]


def test_daily_run_includes_current_year_by_default(spark, unkeyed, tmp_path):
    assert main(["daily", str(unkeyed), str(tmp_path / "out"), *RAW_INPUT_ARGS]) == 0
    published = (tmp_path / "out/published/yearly_total.csv").read_text()
    assert published.splitlines()[1:] == [f"0,{THIS_YEAR},3,1,1,1,33.33,100.0"]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert "monthly_total: Publish" in listing
    assert ": None" not in listing


def test_query_applies_settings_and_writes_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        incidents=[make_incident(1, "2010-01-01"), make_incident(2)],
    )
    year_args = ["--first-year=2009", "--last-year=2011"]
    assert (
        main(
            [
                "query",
                "located_incidents",
                data_dir,
                "--output",
                str(tmp_path),
                *year_args,
            ]
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "results/located_incidents")), "incident_id"
    ) == [(1,)]


def test_backfill_then_refresh_from_newer_snapshot(spark, tmp_path, capsys):
    layers = {"streets": [make_street(1)], "communities": [make_community(1)]}
    old_snapshot = write_tables(
        tmp_path / "old", incidents=[make_incident(1)], **layers
    )
    new_snapshot = write_tables(
        tmp_path / "new",
        incidents=[make_incident(1), make_incident(2, "2021-01-01")],
        **layers,
    )
    facts_path = str(tmp_path / "facts")
    year_args = ["--first-year=2020", "--last-year=2021"]
    assert main(["backfill", old_snapshot, facts_path, *year_args]) == 0
    assert (
        main(["refresh", new_snapshot, facts_path, "--since", old_snapshot, *year_args])
        == 0
    )
    assert "refreshed years: 2021" in capsys.readouterr().out
    assert collect_rows(spark.read.parquet(facts_path), "incident_id") == [(1,), (2,)]


def test_stream_stops_after_processing_available_data(spark, tmp_path):
    write_rows(
        tmp_path / "inbox/incidents/1.parquet",
        "incidents",
        [make_incident(1, **GUN_POSSESSION)],
    )
    assert (
        main(
            ["stream", "block_episodes", str(tmp_path / "inbox"), str(tmp_path / "job")]
        )
        == 0
    )
    assert list((tmp_path / "job/episodes").rglob("*.parquet"))


def test_invalid_arguments_report_error_without_traceback(spark, tmp_path, capsys):
    assert (
        main(["load", "incidents", str(tmp_path / "nowhere"), str(tmp_path / "out")])
        == 1
    )
    assert "nowhere does not exist" in capsys.readouterr().err
    for argv in (
        ["stream", "facts", "in", "out"],
        ["daily", "in", "out", "--last-year=2000"],
    ):
        with pytest.raises(SystemExit):
            main(argv)
