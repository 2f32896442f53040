"""Test the shuffle counts, table scans and persisted columns of the large jobs. All records are synthetic."""

import gzip
import hashlib
import re
from contextlib import contextmanager
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from curbline import Settings, YearRange
from curbline.analysis import series, summaries
from curbline.analysis.facts import FactBuilder
from curbline.operators import joins
from curbline.operators.nearest import LineIndex
from curbline.sources import csv_records
from curbline.sources.scratch import materialize
from curbline.streaming.facts import FactStream, MonthlyTotalStream
from tests.helpers import (
    ROBBERY,
    assert_rows_equal,
    location_at,
    make_community,
    make_df,
    make_incident,
    collect_rows,
    session_settings,
    make_street,
)


@pytest.fixture
def builder(spark):
    streets = make_df(
        spark, "streets", [make_street(1), make_street(2, (0, 500), (100, 500))]
    )
    return FactBuilder(
        streets,
        make_df(spark, "communities", [make_community(1)]),
        Settings(years=YearRange(2019, 2020)),
    )


@pytest.fixture
def incidents(spark):
    """Return three incidents per year, each at a distinct location near the first street."""
    return make_df(
        spark,
        "incidents",
        [
            make_incident(n, f"{2019 + n % 2}-05-05", **location_at(10 * n, 5))
            for n in range(6)
        ],
    )


@contextmanager
def written_frames():
    """Yield a list that captures the DataFrames written to Parquet within the context, in write order."""
    dfs, original_write = [], DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield dfs


def get_shuffle_exchanges(df, capsys):
    df.explain()
    return re.findall(
        r"- Exchange (?:hash|range)partitioning.*",
        capsys.readouterr().out.split("Initial")[0],
    )


def test_preaggregation_shuffles_once_and_preserves_summaries(spark, capsys):
    streets = [
        make_street(1),
        make_street(2, (0, 500), (100, 500), trans_id="1"),
        make_street(3, (0, 900), (100, 900)),
    ]
    rows = [
        make_incident(n, f"2020-{1 + n % 4:02d}-05", ward=n or None) for n in range(12)
    ]
    rows += [
        make_incident(20, "2020-01-09", **location_at(50, 505)),
        make_incident(21, "2020-02-09", case_number="A RATHER LONG NUMBER"),
    ]
    rows += [make_incident(22, case_number=None, **location_at(50, 905))]
    builder = FactBuilder(
        make_df(spark, "streets", streets),
        make_df(spark, "communities", [make_community(1)]),
    )
    facts = materialize(builder.build(make_df(spark, "incidents", rows)))
    with session_settings(spark, {joins.ROWS_PER_TASK_KEY: "5"}):
        preaggregated = summaries.preaggregate_by_segment(facts)
    shuffles = get_shuffle_exchanges(preaggregated, capsys)
    assert sum("_share" in shuffle for shuffle in shuffles) == 1 and not any(
        "year_month" in shuffle for shuffle in shuffles
    )

    preaggregated = materialize(preaggregated)
    fully_aggregated_months = collect_rows(
        preaggregated.where("is_whole_month"), "trans_id", "year_month"
    )
    assert fully_aggregated_months == [
        ("1", "2020-03"),
        ("1", "2020-04"),
        ("3", "2020-05"),
    ]
    for summary_fn in (summaries.segment_month_summary, summaries.segment_summary):
        assert summary_fn(preaggregated).dtypes == summary_fn(facts).dtypes
        assert_rows_equal(summary_fn(preaggregated), summary_fn(facts))


def test_small_gzip_with_large_uncompressed_size_is_read_line_by_line(spark, tmp_path):
    records = ["id,text", *(f'{n},"two\nlines"' for n in range(1000))]
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress("\n".join(records).encode()))
    with (
        session_settings(spark, {csv_records.WHOLE_FILE_BYTES_KEY: "10000"}),
        mock.patch.object(
            csv_records, "_WHOLE_RECORD", "a file that is read whole gives no records"
        ),
    ):
        records_df, _ = csv_records.read_records(spark, str(tmp_path))
    assert collect_rows(records_df, "place", "csv_text") == list(enumerate(records))


def test_nearest_shuffles_cells_once_and_ranks_within_join_partitions(
    spark, as_if_large, capsys
):
    shapes = make_df(
        spark,
        "shape_id long, lines_m array<array<array<double>>>",
        [(1, [[[0, 0], [100, 0]]])],
    )
    points = materialize(
        make_df(spark, "point int, x double, y double", [(1, 50, 10), (2, 50, 900)])
    )
    matches = LineIndex(shapes).nearest(points)
    assert sorted((row.point, row.distance_m) for row in matches.collect()) == [
        (1, 10),
        (2, 900),
    ]
    shuffle_keys = [
        re.search(r"partitioning\((\w+)", shuffle)[1]
        for shuffle in get_shuffle_exchanges(matches, capsys)
    ]
    # The distant point needs two joins. Each shuffles both sides and is followed by a ranking step.
    assert (
        shuffle_keys.count("FLOOR"),
        shuffle_keys.count("_column"),
        shuffle_keys.count("point"),
    ) == (1, 1 + 4, 2)


def test_micro_batch_scans_each_persisted_index_table_once(
    spark, builder, incidents, tmp_path
):
    job = FactStream(spark, str(tmp_path), builder)
    job.store(job.prepare(incidents), 0)
    batch = job.prepare(
        make_df(
            spark,
            "incidents",
            [make_incident(6), make_incident(7, **location_at(50, 30_000))],
        )
    )
    with written_frames() as written_dfs:
        job.store(batch, 1)
    scanned_tables = [
        name
        for df in written_dfs
        for name in set(re.findall(r"/map/(\w+)/", " ".join(df.inputFiles())))
    ]
    assert sorted(scanned_tables) == ["boxes_0", "cells", "leaves", "owners_by_cells"]
    assert not {"block", "location_description", "updated_on"} & set(batch.columns)
    assert collect_rows(job.result(), "incident_id", "street_id") == [
        (n, 1 + n // 7) for n in range(8)
    ]


def test_monthly_stream_persists_only_required_columns(
    spark, builder, incidents, tmp_path
):
    incidents = incidents.union(
        make_df(spark, "incidents", [make_incident(6, arrest=True, **ROBBERY)])
    )
    job = MonthlyTotalStream(spark, str(tmp_path), builder)
    with written_frames() as written_dfs:
        job.store(job.prepare(incidents), 0)
    (location_columns,) = (
        set(df.columns)
        for df in written_dfs
        if {"copies", "trans_id"} <= set(df.columns)
    )
    assert location_columns == {
        "longitude",
        "latitude",
        "community_area",
        "copies",
        "trans_id",
    }
    assert "case_number" not in job.prepare(incidents).columns
    assert_rows_equal(
        job.result(), series.compute_monthly_totals(builder.build(incidents))
    )
