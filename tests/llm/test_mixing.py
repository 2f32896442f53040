"""Tests for source mixing against hand-computed and brute-force token targets."""

import random
from collections import Counter

import pytest

from curbline.llm import queries
from curbline.llm.mixing import mix_sources, plan_mix
from curbline.llm.prefix_sums import with_prefix_sums
from tests.helpers import make_df, collect_rows, session_settings
from tests.llm.made_up import generate_text

SOURCE_DOCS_SCHEMA = "doc_id long, source string, text string"
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_prefix_sums_carry_across_partitions(spark):
    rows = [
        (group, n, n % 7)
        for group, size in (("a", 3), ("b", 400), ("c", 40))
        for n in range(size)
    ]
    with session_settings(spark, NO_COALESCE_CONFIG):
        result = with_prefix_sums(
            make_df(spark, "g string, n int, x int", rows),
            {"sum": "x", "rows": "1"},
            ["n"],
            ["g"],
        )
        assert collect_rows(result) == [
            (g, n, x, sum(m % 7 for m in range(n)), n) for g, n, x in rows
        ]


def test_redistributes_budget_until_no_source_exceeds_max_epochs(spark):
    rows = [
        (n, source, "w " * size)
        for n, (source, size) in enumerate([("a", 10), ("b", 30), (None, 60), ("z", 0)])
    ]
    plan = plan_mix(
        make_df(spark, SOURCE_DOCS_SCHEMA, rows),
        {"a": 3, "b": 2, None: 1, "z": 5},
        total_ratio=1.5,
        max_epochs=2,
    )
    assert collect_rows(plan, "source", "target", "taken") == [
        (None, 70, 70),
        ("a", 20, 20),
        ("b", 60, 60),
        ("z", 0, 0),
    ]


def test_samples_exact_token_budget_per_source(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", "hot", "rare", None, "unused"]),
            generate_text(rng, n % 40),
        )
        for n in range(400)
    ]
    rows += [
        (400, "rare", None),
        (None, "rare", " lead and\ttrail\n"),
        *[(401, "rare", "same row")] * 3,
    ]
    docs = make_df(spark, SOURCE_DOCS_SCHEMA, rows)
    weights = {"hot": 1, "rare": 2, None: 1}
    with session_settings(spark, NO_COALESCE_CONFIG):
        mixed = collect_rows(mix_sources(docs, weights))

    total_tokens = sum(len((text or "").split()) for _, _, text in rows)
    sampled_tokens = Counter()
    original_texts = {doc_id: text for doc_id, _, text in rows}
    for doc_id, source, text, _ in mixed:
        sampled_tokens[source] += len(text.split())
        assert original_texts[doc_id].startswith(text)
    assert sampled_tokens == pytest.approx(
        {source: total_tokens * weight / 4 for source, weight in weights.items()},
        abs=0.5,
    )
    assert (
        max(
            Counter(
                source
                for doc_id, source, text, _ in mixed
                if text != original_texts[doc_id]
            ).values()
        )
        == 1
    )
    assert {epoch for _, source, _, epoch in mixed if source == "hot"} == {0}
    assert [epoch for doc_id, _, _, epoch in mixed if doc_id == 401][:6] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert collect_rows(mix_sources(docs.repartition(5), weights)) == mixed
    assert collect_rows(mix_sources(docs, weights, seed=1)) != mixed


def test_truncates_long_text_at_token_budget(spark):
    docs = make_df(spark, SOURCE_DOCS_SCHEMA, [(1, "a", "wörd\n " * 200_000)])
    assert collect_rows(mix_sources(docs, {"a": 1}, total_ratio=0.75), "text") == [
        (("wörd\n " * 150_000).strip(),)
    ]


def test_query_on_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    documents = collect_rows(
        queries.read(spark, data_dir, "documents"), "doc_id", "source", "text"
    )
    sizes = Counter()
    for _, source, text in documents:
        sizes[source] += len(text.encode().split())
    weights, targets = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))
    }, {}
    while weights:
        tokens_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in weights
            if weights[source] * tokens_per_weight > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: weight * tokens_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    sampled_tokens = Counter()
    for (doc_id, source, text), row in zip(
        documents, collect_rows(queries.source_mix(spark, data_dir)), strict=True
    ):
        assert row[:4] == (
            doc_id,
            len(text.encode().split()),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row[4] <= 2 * row[1]
        sampled_tokens[source] += row[4]
    assert sampled_tokens == pytest.approx(targets, abs=0.5)
