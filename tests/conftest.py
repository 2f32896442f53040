"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from curbline.operators.joins import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from curbline.session import build_session
from curbline.sources.csv_records import WHOLE_FILE_BYTES_KEY
from tests import awkward_town
from tests.helpers import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many query plans on tiny tables, so the optimizing JIT compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("local[*]", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the generated sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_town.tables())


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small test data: no broadcast joins, salted keys and split files."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES_KEY: "0",
        ROWS_PER_TASK_KEY: "60",
    }
    with session_settings(spark, thresholds | {WHOLE_FILE_BYTES_KEY: "0"}):
        yield
