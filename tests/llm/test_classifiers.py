"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from curbline.llm import quality, queries, toxicity
from curbline.llm.boosting import fit_isotonic, fit_trees
from curbline.llm.quality import (
    FEATURES,
    fit_quality,
    non_negative_risk,
    score_quality,
    text_features,
)
from curbline.sources.scratch import materialize
from tests.helpers import make_df, collect_rows
from tests.llm.made_up import collect_by_id, generate_text, make_documents, words

LABELS_SCHEMA = "doc_id long, toxic int"
EDGE_CASE_ROWS = [
    (None, "no id"),
    (-1, None),
    (-2, ""),
    (-3, "twice"),
    (-3, "twice"),
    (-4, "very long. " * 100_000),
]


def held_out_recall(spark, data_dir, query, label_col):
    """Return the per-class recall on the held-out documents."""
    held_out_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(queries.read(spark, data_dir, "labels"), "doc_id")
    )
    return dict(
        collect_rows(
            held_out_df.groupBy(label_col).agg(
                expr(f"avg(int(predicted = {label_col}))")
            )
        )
    )


def test_quality_recall_on_held_out_documents(spark, sample_data):
    recall = held_out_recall(
        spark, str(sample_data / "sf0.1"), queries.quality_scores, "quality"
    )
    assert recall[1] >= 0.97 and recall[0] >= 0.85


def test_toxicity_recall_on_held_out_documents(spark, sample_data):
    recall = held_out_recall(
        spark, str(sample_data / "sf0.1"), queries.toxicity_scores, "toxic"
    )
    assert recall[0] >= 0.99 and recall[1] >= 0.85


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, sample_data, tmp_path, query):
    data_dir = sample_data / "sf0.001"
    scores = materialize(query(spark, str(data_dir)))
    flip_exprs = [
        f"IF(held_out, 1 - {label}, {label}) AS {label}"
        for label in ("quality", "toxic")
    ]
    labels = (
        queries.read(spark, str(data_dir), "labels")
        .join(scores, "doc_id")
        .selectExpr("doc_id", *flip_exprs)
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read(spark, str(data_dir), "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_rows(query(spark, str(tmp_path))) == collect_rows(scores)


def test_estimates_class_prior_and_detects_low_quality_without_negative_labels(spark):
    rng = random.Random(1)
    # Three kinds of synthetic low-quality text make up 30% of the corpus.
    corruptions = [
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(tokens[:3] * 30),
    ]
    corpus = [
        (
            corruptions[n % 10](words(rng, 90))
            if n % 10 < 3
            else generate_text(rng, rng.randint(40, 200))
        )
        for n in range(1500)
    ]
    docs = make_documents(spark, [*corpus, *EDGE_CASE_ROWS])
    features_df = materialize(
        docs.select("doc_id", text_features(col("text")).alias("features"))
    )
    model = fit_quality(
        features_df.where("doc_id % 10 >= 3 AND doc_id < 700"),
        features_df,
        max_rows=1000,
    )
    assert model.prior == pytest.approx(0.7, abs=0.05)

    scores = collect_by_id(score_quality(docs, model), "score")
    assert (
        np.mean([(scores[n] >= 0.3) == (n % 10 >= 3) for n in range(700, 1500)]) >= 0.98
    )
    assert scores[-1] == scores[-2] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert set(
        collect_by_id(
            score_quality(docs, fit_quality(features_df.limit(0), features_df)), "score"
        ).values()
    ) == {0.5}


def test_learns_negatives_missing_from_sample_using_full_table(spark):
    def make_features(doc_id):
        return [float(doc_id % 4 == 0), *(0.0 for _ in FEATURES[1:])]

    features_df = make_df(
        spark,
        "doc_id long, features array<double>",
        [(n, make_features(n)) for n in range(400)],
    )
    positive_sample = np.array([make_features(1)] * 1000)
    with mock.patch.multiple(
        quality, _sample=lambda *_: positive_sample, _estimate_prior=lambda *_: 0.75
    ):
        with mock.patch.object(
            quality, "_descend", lambda gradient, start, ridge, steps: start
        ):
            model = fit_quality(features_df.where("doc_id % 4 = 1"), features_df)
    scores = collect_by_id(features_df.withColumn("score", model.score()), "score")
    assert scores[0] < 0.05 and scores[1] > 0.95


def test_negative_class_risk_is_clamped_at_zero():
    positive_stats = np.array([0.9, 1.0])
    assert non_negative_risk(
        positive_stats, np.array([0.6, 2.0]), 0.5
    ) == pytest.approx([0.05 + 0.15, -0.5 + 1.5])
    assert non_negative_risk(
        positive_stats, np.array([0.4, 2.0]), 0.5
    ) == pytest.approx([0.05, -1.5])


def test_detects_second_person_insults_even_when_obfuscated(spark):
    rng = random.Random(2)
    # Only the first template is labeled toxic; the others use the same words in non-toxic contexts.
    templates = [
        "you are an idiot {}",
        "you are {}",
        "an idiot {} you are",
        "an idiot {}",
        "{}",
        "{}",
    ]
    corpus = [
        templates[n % 6].format(generate_text(rng, rng.randint(20, 60)))
        for n in range(600)
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 6 == 0)) for n in range(400)] + [(None, 1), (-1, 0), (-2, None)],
    )
    docs = make_documents(
        spark,
        [*corpus, (-9, f"you are an 1d10t {generate_text(rng, 40)}"), *EDGE_CASE_ROWS],
    )
    scores = collect_by_id(
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), "score"
    )
    assert all((scores[n] >= 0.7) == (n % 6 == 0) for n in range(400, 600))
    assert scores[-9] >= 0.7 > scores[-1] == scores[-2]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(-3, 0)], 0.0), ([(-3, 1), (-3, 0)], 1.0)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    model = toxicity.fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert collect_rows(toxicity.score_toxicity(docs, model), "score") == [
        (score,)
    ] * len(EDGE_CASE_ROWS)


def test_extracts_toxicity_features():
    values = toxicity.extract_features(
        "YOU are a l0ser and zorgles!!", toxicity.Lexicon({}, {b"zorgl": 2})
    )
    features = dict(zip(toxicity.FEATURES, values, strict=True))
    expected = {
        "insult_density": 1 / 6,
        "stem_grade_2_density": 1 / 6,
        "stem_grade_3_density": 0,
        "worst_passage": 2,
    }
    expected |= {
        "second_person_proximity": 1 / 3,
        "capitals": 3 / 21,
        "exclamations": 2 / 6,
        "obfuscation": 1 / 6,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(3).uniform(size=(3000, 3))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    margins = fit_trees(features[:2000], labels[:2000].astype(int)).margins(
        features[2000:]
    )
    assert np.mean((margins > 0) == labels[2000:]) >= 0.97


def test_isotonic_regression_pools_violators_and_ties():
    scores, probabilities = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert np.interp([1, 2, 3, 4, 5], scores, probabilities).tolist() == [
        0,
        0.5,
        0.5,
        0.5,
        1,
    ]
