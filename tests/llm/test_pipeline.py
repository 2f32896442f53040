"""Tests for the corpus pipeline and for how all operators handle empty input and column name collisions."""

import random

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from curbline.llm import queries
from curbline.llm.decontamination import mark_contamination
from curbline.llm.html_text import extract_text
from curbline.llm.licenses import scan_licenses
from curbline.llm.line_dedup import dedup_lines
from curbline.llm.near_dedup import mark_near_duplicates
from curbline.llm.quality import FEATURES, QualityModel, score_quality
from curbline.sources.scratch import materialize
from tests.helpers import make_df, collect_rows
from tests.llm.made_up import DOCUMENTS_SCHEMA, collect_by_id, generate_text
from tests.llm.test_decontamination import tokens
from tests.llm.test_near_dedup import brute_force_near_dedup

COLLIDING_COLUMNS = "doc found found_key record share repetition copies digest place line tokens words wanted node a.b".split()
OPERATORS = {
    "lines": dedup_lines,
    "html": lambda docs: extract_text(docs, html="text"),
    "quality": lambda docs: score_quality(
        docs, QualityModel((0.0,) * len(FEATURES), 0.0, 0.5)
    ),
    "licenses": scan_licenses,
    "near_duplicates": mark_near_duplicates,
    "contamination": lambda docs: mark_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
}


@pytest.fixture(scope="module")
def untidy(spark):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, 30), "en", f"s{n % 2}", 1) for n in range(1, 7)]
    rows += [
        rows[0],
        (None, generate_text(rng, 30), None, None, None),
        (8, None, "en", "s0", 0),
        (9, "", "en", None, 0),
    ]
    extra_columns = {name: lit("mine") for name in COLLIDING_COLUMNS} | {
        "tags": expr("map('a', 1)")
    }
    return materialize(
        make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(extra_columns)
    )


def assert_extra_columns_unchanged(result):
    assert set(collect_rows(result, *(f"`{name}`" for name in COLLIDING_COLUMNS))) == {
        ("mine",) * len(COLLIDING_COLUMNS)
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_extra_columns(untidy, name):
    stale_output_columns = {
        column: lit("old")
        for column in ("score", "Kept", "title", "removed", "leaks", "findings")
    }
    result = OPERATORS[name](untidy.withColumns(stale_output_columns))
    assert result.count() == untidy.count()
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert_extra_columns_unchanged(result)
    empty_result = OPERATORS[name](untidy.withColumns(stale_output_columns).limit(0))
    assert empty_result.dtypes == result.dtypes and empty_result.count() == 0


@pytest.mark.parametrize("name", ["lines", "contamination"])
def test_operator_plan_has_no_python_udfs_or_cross_joins(untidy, name, monkeypatch):
    plans, writer_cls = [], type(untidy.write)
    original_parquet = writer_cls.parquet

    def record_plan_and_write(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().optimizedPlan().toString())
        return original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", record_plan_and_write)
    materialize(OPERATORS[name](untidy))
    assert len(plans) > 1 and not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow", "Cross")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_dirty_and_empty_input(spark, sample_data, untidy, name, stage):
    data_dir = str(sample_data / "sf0.001")
    result = stage(spark, untidy, data_dir)
    added_columns = ["size", "shard", "slot"] if name == "sharding" else []
    assert result.columns == untidy.columns + added_columns
    assert_extra_columns_unchanged(result)
    if name != "mixing":
        assert result.count() == untidy.count() - (name == "near_dedup")
    assert stage(spark, untidy.limit(0), data_dir).count() == 0


def test_each_stage_consumes_previous_stage_output(spark, sample_data, monkeypatch):
    data_dir = str(sample_data / "sf0.01")
    stage_outputs = []

    def materialize_and_record(docs):
        stage_outputs.append(materialize(docs))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    sharded_df = corpus_pipeline.run(spark, data_dir)
    non_toxic_df, deduped_df, decontaminated_df, mixed_df, _ = stage_outputs

    predictions = collect_by_id(queries.toxicity_scores(spark, data_dir), "predicted")
    assert (
        set(collect_by_id(non_toxic_df, "text"))
        == {doc_id for doc_id, is_toxic in predictions.items() if not is_toxic}
        < set(predictions)
    )
    groups = brute_force_near_dedup(collect_rows(non_toxic_df, "doc_id", "text"), 5, 80)
    assert collect_rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id, _, _, is_retained in groups if is_retained
    ]
    benchmark_items = [
        " ".join(tokens(text))
        for (text,) in collect_rows(queries.read(spark, data_dir, "benchmark"), "text")
    ]
    normalized_texts = {
        doc_id: " ".join(tokens(text))
        for doc_id, text in collect_by_id(deduped_df, "text").items()
    }
    retained_texts = collect_by_id(decontaminated_df, "text")
    assert set(retained_texts) == {
        doc_id
        for doc_id, text in normalized_texts.items()
        if not any(item in text for item in benchmark_items)
    }

    sampled_rows = collect_rows(mixed_df, "doc_id", "text", "n_chars")
    assert all(
        retained_texts[doc_id].startswith(text) and n_chars == len(text)
        for doc_id, text, n_chars in sampled_rows
    )
    total_tokens = sum(len(text.split()) for text in retained_texts.values())
    assert sum(len(text.split()) for _, text, _ in sampled_rows) == pytest.approx(
        1.5 * total_tokens, abs=10
    )
    assert collect_rows(sharded_df, *mixed_df.columns) == collect_rows(mixed_df)
    assert sharded_df.select("shard", "slot").distinct().count() == len(sampled_rows)
