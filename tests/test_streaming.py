"""Test streaming jobs with late records and with a failure right after a batch write, which makes Spark replay it."""

from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from curbline.analysis.facts import FactBuilder
from curbline.sources import schemas
from curbline.sources.tables import TABLE_SCHEMAS
from curbline.streaming.alerts import BeatAlertStream, BlockEpisodeStream
from curbline.streaming.arrests import ArrestMatchStream, union_feeds
from curbline.streaming.corrections import CorrectedTotalStream
from curbline.streaming.facts import FactStream, MonthlyTotalStream
from curbline.streaming.job import read_parquet_stream
from tests.helpers import (
    ARMED_ROBBERY,
    GUN_POSSESSION,
    ROBBERY,
    Stop,
    location_at,
    make_community,
    make_df,
    make_incident,
    to_datetime,
    collect_rows,
    make_street,
    update,
    make_withdrawal,
    write_rows,
)


@pytest.fixture(scope="module")
def builder(spark):
    streets_df = make_df(
        spark, "streets", [make_street(1), make_street(2, (0, 0), (0, 100))]
    )
    return FactBuilder(streets_df, make_df(spark, "communities", [make_community(1)]))


def stop_after_storing(job, stream_df):
    original_store = job.store

    def store_then_stop(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise Stop

    with mock.patch.object(job, "store", store_then_stop), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job.catch_up(stream_df)


@pytest.fixture
def two_deliveries(spark, tmp_path):
    """Return a function that streams two files through a job, replays the second, and returns the result after each."""

    def run(job_factory, first_batch, second_batch, table="incidents", columns=()):
        def catch_up_and_collect():
            job = job_factory(str(tmp_path / "job"))
            job.catch_up(stream_df)
            return collect_rows(job.result(), *columns)

        write_rows(tmp_path / "inbox/1.parquet", table, first_batch)
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), TABLE_SCHEMAS[table]
        )
        first_result = catch_up_and_collect()
        write_rows(tmp_path / "inbox/2.parquet", table, second_batch)
        stop_after_storing(job_factory(str(tmp_path / "job")), stream_df)
        return first_result, catch_up_and_collect()

    return run


def test_facts_are_appended_exactly_once(spark, builder, two_deliveries):
    late_batch = [
        make_incident(2, "2014-01-01", **location_at(0, 0)),
        make_incident(3),
        make_incident(4, community_area=None),
    ]
    columns = ("incident_id", "street_id", "year")
    before, after = two_deliveries(
        lambda path: FactStream(spark, path, builder),
        [make_incident(1)],
        late_batch,
        columns=columns,
    )
    assert before == [(1, 1, 2020)]
    assert after == [(1, 1, 2020), (2, 1, 2014), (2, 2, 2014), (3, 1, 2020)]


def test_late_record_updates_monthly_totals(spark, builder, two_deliveries):
    first_batch = [
        make_incident(1, "2015-02-01", **ROBBERY),
        make_incident(2, "2026-01-01"),
    ]
    late_batch = [make_incident(3, "2015-02-28", arrest=True, **ROBBERY)]
    columns = ("year_month", "total_violent_count", "vi_ar")
    before, after = two_deliveries(
        lambda path: MonthlyTotalStream(spark, path, builder),
        first_batch,
        late_batch,
        columns=columns,
    )
    assert before == [("2015-02", 1, 0.0), ("2026-01", 0, None)]
    assert after == [("2015-02", 2, 50.0), ("2026-01", 0, None)]


def test_stale_update_does_not_restore_withdrawn_incident(spark, two_deliveries):
    snapshot_df = make_df(
        spark, "incidents", [make_incident(1, district=1), make_incident(2, district=2)]
    )
    second_batch = [
        update(8, 1, district=1),
        update(7, 2, district=2, arrest=True, **ROBBERY),
        update(6, 3, district=2),
    ]
    before, after = two_deliveries(
        lambda path: CorrectedTotalStream(spark, path, snapshot_df),
        [make_withdrawal(9, 1)],
        second_batch,
        "incident_updates",
    )
    assert before == [(2, 2020, 1, 0, 0, 0)]
    assert after == [(2, 2020, 2, 1, 0, 1)]


def test_late_record_creates_and_updates_alerts(spark, two_deliveries):
    first_batch = [
        make_incident(n, day, **ROBBERY)
        for n, day in enumerate(["2014-01-01", "2014-01-01", "2014-01-07T23:59"])
    ]
    late_batch = [
        make_incident(5, "2014-01-06", arrest=True, **ARMED_ROBBERY),
        make_incident(6, "2014-01-06", beat=None, **ROBBERY),
    ]
    before, after = two_deliveries(
        lambda path: BeatAlertStream(spark, path), first_batch, late_batch
    )
    assert before == [(101, date(2014, 1, 1), 3, 0, 0)]
    assert after == [
        (101, date(2013, 12, 31), 3, 1, 1),
        (101, date(2014, 1, 1), 4, 1, 1),
    ]


def test_late_record_merges_two_episodes(spark, two_deliveries):
    days = ["2019-12-29", "2020-01-04", "2020-01-04", "2020-01-07T00:00:01"]
    first_batch = [
        make_incident(n, day, **GUN_POSSESSION) for n, day in enumerate(days)
    ]
    late_batch = [
        make_incident(9, "2020-01-01", block=" 001xx n main st", **ARMED_ROBBERY)
    ]
    before, after = two_deliveries(
        lambda path: BlockEpisodeStream(spark, path), first_batch, late_batch
    )
    assert before == [
        ("001XX N MAIN ST", datetime(2020, 1, 4), datetime(2020, 1, 4), 2, 0)
    ]
    assert after == [
        ("001XX N MAIN ST", datetime(2019, 12, 29), datetime(2020, 1, 4), 4, 1)
    ]


def test_arrests_match_incidents_regardless_of_arrival_order(spark, tmp_path):
    def write_batch_and_read_stream(batch_number, incidents, arrests):
        write_rows(
            tmp_path / f"incidents/{batch_number}.parquet", "incidents", incidents
        )
        write_rows(
            tmp_path / f"arrests/{batch_number}.parquet",
            "arrests",
            [(n, case, to_datetime(t)) for n, case, t in arrests],
        )
        return union_feeds(
            read_parquet_stream(spark, str(tmp_path / "incidents"), schemas.INCIDENTS),
            read_parquet_stream(spark, str(tmp_path / "arrests"), schemas.ARRESTS),
        )

    job = ArrestMatchStream(spark, str(tmp_path / "job"))
    job.catch_up(
        write_batch_and_read_stream(
            1,
            [make_incident(1, "2015-12-31")],
            [(1, "C1", "2015-12-31"), (2, " c2", "2020-01-30")],
        )
    )
    arrests = [
        (1, "C1", "2015-12-31"),
        *2 * [(3, "C1", "2016-01-01")],
        (4, "C1", "2016-01-30T00:00:01"),
    ]
    stream_df = write_batch_and_read_stream(
        2, [make_incident(2, "2019-12-31")], arrests
    )
    stop_after_storing(job, stream_df)
    job.catch_up(stream_df)
    matches = collect_rows(job.result(), "incident_id", "arrest_id", "wait_seconds")
    assert matches == [(1, 1, 0), (1, 3, 86_400), (2, 2, 2_592_000)]
