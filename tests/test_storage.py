"""Test scratch storage and versioned tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from curbline.sources.scratch import materialize, new_scratch_path, temporary_steps
from curbline.sources.tables import SourceError
from curbline.sources.versioned_table import CountTable, VersionedTable
from tests.helpers import make_df, collect_rows

ROW_SCHEMA = "name string, year int, n long"


def make_mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    configured_session = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "x").startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_cluster_session({}), "x")


def test_temporary_steps_deletes_only_files_created_in_its_scope(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    persistent_file = get_first_input_file(materialize(spark.range(3)))
    with temporary_steps():
        temp_file = get_first_input_file(materialize(spark.range(3)))
        assert temp_file.exists()
    assert persistent_file.exists()
    assert not temp_file.exists()


@pytest.fixture
def reopen(spark, tmp_path):
    def open_table():
        return VersionedTable(
            spark, str(tmp_path), key=["name", "year"], partition="year"
        )

    open_table().overwrite(
        make_df(spark, ROW_SCHEMA, [("a", 1, 1), ("b", 2, 1), ("c", 2, 1), ("d", 3, 1)])
    )
    return open_table


def test_merge_and_compaction_do_not_affect_other_partitions_or_existing_readers(
    spark, reopen
):
    before = reopen()
    reopen().merge(
        make_df(
            spark,
            f"{ROW_SCHEMA}, weight int",
            [("b", 2, 5, 1), ("d", 3, 1, -1), ("e", -4, 1, 1)],
        ),
        position=7,
    )
    expected = [("a", 1, 1), ("b", 2, 5), ("c", 2, 1), ("e", -4, 1)]
    assert (
        collect_rows(reopen().read()) == expected and not reopen().superseded_folders()
    )

    reopen().compact()
    after = reopen()
    assert collect_rows(after.read()) == expected
    assert after.read([1]).inputFiles() == before.read([1]).inputFiles()
    assert (before.position, after.position) == (-1, 7)
    assert {Path(directory).name for directory in after.superseded_folders()} == {
        "part=-4",
        "part=2",
        "part=3",
    }
    assert collect_rows(before.read([3])) == [("d", 3, 1)]


def test_count_table_drops_groups_that_sum_to_zero(spark, reopen, tmp_path):
    count_table = CountTable(
        spark, str(tmp_path), ["name", "year"], "year", row_count="n"
    )
    count_table.add(make_df(spark, ROW_SCHEMA, [("a", 1, -1), ("b", 2, 1)]), position=0)
    count_table.add(make_df(spark, ROW_SCHEMA, [("b", 2, 1), ("z", 2, 1)]), position=1)
    for min_patches in (3, 2, 1):
        count_table.compact(min_patches)
        assert collect_rows(count_table.read()) == [
            ("b", 2, 3),
            ("c", 2, 1),
            ("d", 3, 1),
            ("z", 2, 1),
        ]


def test_failed_and_conflicting_writes_leave_table_unchanged(spark, reopen):
    stale_table = reopen()
    reopen().merge(make_df(spark, f"{ROW_SCHEMA}, weight int", [("d", 3, 1, -1)]))
    expected = collect_rows(reopen().read())
    with pytest.raises(FileExistsError):
        stale_table.overwrite(make_df(spark, ROW_SCHEMA, []))
    with pytest.raises(PySparkException):
        reopen().overwrite(
            reopen()
            .read()
            .selectExpr("name", "year", "IF(year = 2, raise_error('lost'), n) AS n")
        )
    assert collect_rows(reopen().read()) == expected


def test_reading_uninitialized_table_raises(spark, tmp_path):
    with pytest.raises(SourceError):
        VersionedTable(spark, str(tmp_path), ["name"], "0").read()
