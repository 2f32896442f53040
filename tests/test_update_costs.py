"""Test that a small batch touches only a small fraction of the stored data, measured by files read and rows written."""

from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameReader

from curbline.analysis.facts import FactBuilder
from curbline.jobs.incident_store import IncidentHistory, IncidentStore
from curbline.jobs.incremental import (
    create_district_year_counts,
    create_street_month_counts,
)
from curbline.operators.joins import ROWS_PER_TASK_KEY
from curbline.streaming.alerts import BeatAlertStream, BlockEpisodeStream
from curbline.streaming.arrests import ArrestMatchStream, union_feeds
from curbline.streaming.facts import FactStream
from tests.helpers import (
    ARMED_ROBBERY,
    ROBBERY,
    location_at,
    make_community,
    make_df,
    make_incident,
    to_datetime,
    collect_rows,
    session_settings,
    make_street,
    update,
)


@contextmanager
def costs(folder):
    """Yield I/O metrics for `folder`, populated on exit: the fraction of existing files read and the rows written."""
    existing_files = set(folder.rglob("*.parquet"))
    files_read = set()
    original_read = DataFrameReader.parquet
    metrics = SimpleNamespace()

    def read_and_track_files(reader, *paths, **options):
        df = original_read(reader, *paths, **options)
        files_read.update(
            Path(unquote(urlparse(file).path)) for file in df.inputFiles()
        )
        return df

    with mock.patch.object(DataFrameReader, "parquet", read_and_track_files):
        yield metrics
    metrics.share_read = len(files_read & existing_files) / len(existing_files)
    metrics.rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(folder.rglob("*.parquet")) - existing_files
    )


@pytest.fixture
def snapshot(spark):
    with session_settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        yield make_df(
            spark,
            "incidents",
            [
                make_incident(n, f"{2014 + n % 13}-05-05", **ARMED_ROBBERY)
                for n in range(2600)
            ],
        )


@pytest.fixture
def ten_updates(spark):
    """Return updates for ten incidents, spanning ten different years and two ID ranges."""
    dates_by_id = {n: f"{2014 + n % 13}-05-05" for n in (*range(5), *range(1305, 1310))}
    return make_df(
        spark,
        "incident_updates",
        [
            update(n, n, date=day, arrest=True, **ROBBERY)
            for n, day in dates_by_id.items()
        ],
    )


def test_upsert_writes_only_newer_records(spark, snapshot, ten_updates, tmp_path):
    store = IncidentStore(spark, str(tmp_path))
    store.start_from(snapshot)
    with costs(tmp_path) as metrics:
        for _ in range(2):
            store.merge(ten_updates)
    assert metrics.rows_written == 10 and 0 < metrics.share_read < 0.1

    merged_rows = collect_rows(store.current())
    store.compact()
    assert (
        collect_rows(store.current()) == merged_rows
        and store.current().where("arrest").count() == 10
    )
    assert len(store.current().inputFiles()) == 26


def test_history_writes_only_new_and_closed_versions(
    spark, snapshot, ten_updates, tmp_path
):
    history = IncidentHistory(spark, str(tmp_path))
    history.start_from(snapshot)
    with costs(tmp_path) as metrics:
        for _ in range(2):
            history.record(ten_updates)
    assert metrics.rows_written == 20 and 0 < metrics.share_read < 0.1
    assert history.versions().count() == 2610


@pytest.mark.parametrize("by_street", [False, True])
def test_incremental_counts_write_only_deltas(
    spark, snapshot, ten_updates, tmp_path, by_street
):
    builder = FactBuilder(
        make_df(spark, "streets", [make_street(1)]),
        make_df(spark, "communities", [make_community(1)]),
    )
    path = str(tmp_path)
    counts = (
        create_street_month_counts(path, snapshot, builder)
        if by_street
        else create_district_year_counts(path, snapshot)
    )
    with costs(tmp_path) as metrics:
        counts.apply(ten_updates)
    assert metrics.rows_written == 20 + 10 + 10 and 0 < metrics.share_read < 0.1
    arrest_counts = collect_rows(
        counts.read(), "monthly_violent_arrests" if by_street else "violent_arrests"
    )
    assert arrest_counts == 3 * [(0,)] + 10 * [(1,)]


@pytest.mark.parametrize(
    ("stream", "rows_written"), [(BeatAlertStream, 1 + 7), (BlockEpisodeStream, 2)]
)
def test_late_incident_touches_only_affected_time_partitions(
    spark, snapshot, tmp_path, stream, rows_written
):
    job = stream(spark, str(tmp_path))
    job.store(job.prepare(snapshot), 0)
    with costs(tmp_path) as metrics:
        job.store(
            job.prepare(
                make_df(
                    spark,
                    "incidents",
                    [make_incident(9000, "2017-05-05", **ARMED_ROBBERY)],
                )
            ),
            1,
        )
    assert metrics.rows_written == rows_written and 0 < metrics.share_read < 0.1


def test_late_arrest_touches_only_affected_time_partitions(spark, snapshot, tmp_path):
    job = ArrestMatchStream(spark, str(tmp_path))
    arrest_df = make_df(spark, "arrests", [(1, "C3", to_datetime("2017-06-01"))])
    job.store(job.prepare(union_feeds(snapshot, arrest_df.limit(0))), 0)
    with costs(tmp_path) as metrics:
        job.store(job.prepare(union_feeds(snapshot.limit(0), arrest_df)), 1)
    assert metrics.rows_written == 2 and 0 < metrics.share_read < 0.1
    assert collect_rows(job.result(), "incident_id", "arrest_id") == [(3, 1)]


def test_batch_reads_only_required_street_map_tiles(spark, tmp_path):
    distant_streets = [
        make_street(n, (0, 30_000 * n), (100, 30_000 * n)) for n in range(30)
    ]
    communities_df = make_df(spark, "communities", [make_community(1)])
    FactStream(
        spark,
        str(tmp_path),
        FactBuilder(make_df(spark, "streets", distant_streets), communities_df),
    ).store(make_df(spark, "incidents", [make_incident(1)]), 0)
    restarted_job = FactStream(
        spark, str(tmp_path), FactBuilder(make_df(spark, "streets", []), communities_df)
    )
    with costs(tmp_path / "map") as metrics:
        restarted_job.store(
            make_df(
                spark,
                "incidents",
                [
                    make_incident(2, **location_at(50, 90_005)),
                    make_incident(3, **location_at(0, 131_000)),
                ],
            ),
            1,
        )
    assert metrics.rows_written == 0 and 0 < metrics.share_read < 0.1
    assert collect_rows(restarted_job.result(), "incident_id", "street_id") == [
        (1, 0),
        (2, 3),
        (3, 4),
    ]
