"""Test reading downloads and writing exports using real files. All file contents are synthetic."""

import csv
import io
import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from curbline.analysis.quality import audit_incident_files
from curbline.plans import spatial
from curbline.sources.csv_records import (
    WHOLE_FILE_BYTES_KEY,
    assemble_records,
    read_records,
)
from curbline.sources.tables import SourceError, read_table
from tests.helpers import (
    assert_rows_equal,
    make_df,
    collect_rows,
    session_settings,
)


def read_part_files(directory):
    return [path.read_bytes().decode() for path in sorted(directory.glob("part-*"))]


def test_whole_file_and_split_reads_return_same_records_for_fuzzed_csv(spark, tmp_path):
    rng = random.Random(1)
    for file_index in range(20):
        tokens = rng.choices(
            ["a", "b ", ",", '"', '""', "\n", "\r\n", ',"', '",'], k=300
        )
        (tmp_path / f"{file_index}.csv").write_bytes("".join(tokens).encode())

    def collect_records():
        return collect_rows(
            read_records(spark, str(tmp_path))[0], "file_name", "csv_text", "is_header"
        )

    whole_file_records = collect_records()
    with session_settings(
        spark, {WHOLE_FILE_BYTES_KEY: "0", "spark.sql.files.maxPartitionBytes": "250"}
    ):
        assert collect_records() == whole_file_records
    assert sum("\n" in text for _, text, _ in whole_file_records) > 50


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\n', max_size=5), min_size=2, max_size=4),
        min_size=1,
        max_size=6,
    )
)
def test_assemble_records_preserves_well_formed_record_boundaries(rows):
    def serialize_row(row):
        csv.writer(buffer := io.StringIO()).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    records = list(map(serialize_row, rows))
    assert list(assemble_records("\n".join(records).split("\n"))) == [
        (record, False) for record in records
    ]


def test_read_table_raises_on_missing_column_or_table(spark, tmp_path):
    make_df(spark, "streets", []).drop("geometry").write.parquet(
        str(tmp_path / "streets.parquet")
    )
    with pytest.raises(SourceError, match="lacks the columns geometry"):
        read_table(spark, str(tmp_path), "streets")
    with pytest.raises(SourceError, match="no table incidents"):
        read_table(spark, str(tmp_path), "incidents")


def test_segment_map_layer_writes_one_feature_per_row(spark, awkward_dir, tmp_path):
    segments_df = spatial.segment_map_layer(spark, awkward_dir, output=str(tmp_path))
    features = [
        feature
        for text in read_part_files(tmp_path / "segment_map")
        for feature in json.loads(text)["features"]
    ]
    assert_rows_equal(
        segments_df, [tuple(feature["properties"].values()) for feature in features]
    )
    assert {feature["geometry"]["type"] for feature in features} == {"MultiLineString"}
    assert all(
        -88 < line[0][0] < -87
        for feature in features
        for line in feature["geometry"]["coordinates"]
    )
