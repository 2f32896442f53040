"""Tests for the corpus operators' command-line interface."""

import pytest

import corpus_pipeline
from curbline.llm import cli, queries
from tests.helpers import collect_rows


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    listed_names = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_names >= set(cli.QUERIES)


def test_writes_result_and_does_not_overwrite_existing_output(
    spark, sample_data, tmp_path, capsys
):
    data_dir = str(sample_data / "sf0.001")
    output_dir = str(tmp_path / "shards")
    assert cli.main(["shard_assignment", data_dir, output_dir]) == 0
    assert cli.main(["page_texts", data_dir, output_dir]) == 1
    assert "already exists" in capsys.readouterr().err
    assert collect_rows(spark.read.parquet(output_dir)) == collect_rows(
        queries.shard_assignment(spark, data_dir)
    )


def test_pipeline_partitions_output_by_shard(spark, sample_data, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    data_dir = str(sample_data / "sf0.001")
    output_dir = tmp_path / "shards"
    assert corpus_pipeline.main([data_dir, str(output_dir)]) == 0
    assert len(list(output_dir.glob("shard=*"))) == queries.NUM_SHARDS
    output_df = spark.read.parquet(str(output_dir))
    documents = queries.read(spark, data_dir, "documents")
    assert collect_rows(output_df, *documents.columns) == collect_rows(documents)
