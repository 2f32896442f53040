"""Text quality classifier trained on trusted texts and unlabelled web text by positive-unlabelled (PU) learning.

The unlabelled data mixes positives (high quality) and negatives in an unknown proportion. The positive fraction, or
class prior, is estimated first from the top of a ranking, which contains only positives (Garg, Wu, Smola, Balakrishnan
and Lipton, "Mixture proportion estimation and PU learning", 2021). The loss on negatives is then the loss on the
unlabelled data minus the prior times the loss on the trusted texts. This estimate is unbiased, and training keeps it
non-negative (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator",
2017).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, pandas_udf

from curbline.functions.literals import sql_double
from curbline.llm.boosting import sigmoid
from curbline.llm.characters import count_char_classes, encode_char_classes
from curbline.llm.rows import bounded_sample

FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "other_punctuation",
    "words_without_letters",
    "stuttered_words",
    "repeated_words",
    "repeated_phrases",
    "commonest_word",
    "repeated_lines",
    "unfinished_lines",
    "sentence_ends",
    "line_breaks",
    "blanks",
    "shortness",
)
_SCORE_BINS = 1000
_MIN_IMPROVEMENT = 1e-4
# Means are rounded so that the floating-point summation order across tasks does not affect the model.
_ROUNDING_DIGITS = 8


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `FEATURES`, with the estimated fraction of high-quality text in its training corpus."""

    weights: tuple[float, ...]
    intercept: float
    prior: float

    def score(self, features: str = "features") -> Column:
        """Score a `text_features` column from 0 to 1, where higher means more likely to be high quality."""
        terms = [
            f"{sql_double(weight)} * {features}[{i}]"
            for i, weight in enumerate(self.weights)
        ]
        return expr(
            f"1 / (1 + exp(-({' + '.join([sql_double(self.intercept), *terms])})))"
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column computed from each row's full text only. Null texts are scored as empty strings."""
    return docs.withColumn("score", text_features(col("text"))).withColumn(
        "score", model.score("score")
    )


def text_features(text: Column) -> Column:
    @pandas_udf("array<double>")
    def features_udf(texts: pd.Series) -> pd.Series:
        return pd.Series([extract_features(text or "") for text in texts], dtype=object)

    return features_udf(text)


def extract_features(text: str) -> list[float]:
    """Compute the `FEATURES` of a text. All are language-independent ratios."""
    char_classes = encode_char_classes(text)
    words = text.lower().split()
    class_counts = count_char_classes(char_classes)
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    num_distinct_trigrams = len(set(zip(words, words[1:], words[2:])))
    num_chars = max(len(char_classes), 1)
    num_words = max(len(words), 1)
    return [
        class_counts["A"] / max(class_counts["A"] + class_counts["a"], 1),
        *(class_counts[char_class] / num_chars for char_class in "9#!,"),
        1 - len(char_classes.translate(None, b"9.!,#").split()) / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        1 - len(word_counts) / num_words,
        1 - num_distinct_trigrams / (len(words) - 2) if num_distinct_trigrams else 0.0,
        max(word_counts.values(), default=1) / num_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / num_chars,
        sum(len(line) for line in lines if line[-1] not in '.!?"。') / num_chars,
        min(class_counts["."] / num_words, 1.0),
        len(lines) / num_words,
        class_counts[" "] / num_chars,
        1 / math.sqrt(num_words),
    ]


def fit_quality(
    trusted: DataFrame, unlabelled: DataFrame, max_rows: int = 50_000
) -> QualityModel:
    """Fit a model on two DataFrames with `doc_id` and `features`. Trusted texts may also appear in `unlabelled`.

    The prior and the risk are computed on the full data. Uniform samples of at most `max_rows` from each input only
    warm-start the weights, so that few full passes are needed. Duplicate rows are each counted. If either input is
    empty, the returned model scores every text 0.5.
    """
    positive_sample, unlabelled_sample = (
        _sample(rows, max_rows) for rows in (trusted, unlabelled)
    )
    if not (len(positive_sample) and len(unlabelled_sample)):
        return QualityModel((0.0,) * len(FEATURES), 0.0, 0.5)
    stat_exprs = (
        f"{stat}(features[{i}])"
        for stat in ("avg", "stddev_pop")
        for i in range(len(FEATURES))
    )
    mean, stddev = np.round(
        unlabelled.selectExpr(*stat_exprs).first(), _ROUNDING_DIGITS
    ).reshape(2, -1)
    # The offset stops standardization from amplifying noise in near-constant features.
    scale = stddev + 0.05

    def to_design_matrix(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([(rows - mean) / scale, np.ones(len(rows))])

    def build_model(coefficients: np.ndarray, prior: float) -> QualityModel:
        weights = coefficients[:-1] / scale
        return QualityModel(
            tuple(weights.tolist()), float(coefficients[-1] - weights @ mean), prior
        )

    # Evaluate the ranker on held-out trusted texts, because scores on its training data would be biased upwards.
    is_train = expr("pmod(xxhash64(features), 2) = 0")
    ranker = _fit_ranking_model(
        to_design_matrix(_sample(trusted.where(is_train), max_rows)),
        to_design_matrix(unlabelled_sample),
    )
    prior = _estimate_prior(
        build_model(ranker, math.nan), trusted.where(~is_train), unlabelled
    )
    ridge = 0.1 / len(positive_sample)
    samples = (to_design_matrix(positive_sample), to_design_matrix(unlabelled_sample))

    def compute_sample_gradient(coefficients: np.ndarray) -> np.ndarray:
        return non_negative_risk(
            *(_mean_score_and_gradient(rows, coefficients) for rows in samples), prior
        )[1:]

    def compute_full_risk(coefficients: np.ndarray) -> np.ndarray:
        stats = (
            _distributed_mean_score_and_gradient(rows, build_model(coefficients, prior))
            for rows in (trusted, unlabelled)
        )
        risk, *weight_grads, intercept_grad = non_negative_risk(*stats, prior)
        return np.array(
            [risk, *(weight_grads - mean * intercept_grad) / scale, intercept_grad]
        )

    return build_model(
        _minimize_risk(
            compute_full_risk,
            _descend(compute_sample_gradient, ranker, ridge, steps=600),
            ridge,
        ),
        prior,
    )


def _sample(rows: DataFrame, max_rows: int) -> np.ndarray:
    column = bounded_sample(
        rows.select("doc_id", "features"), max_rows, "doc_id", "features"
    ).toArrow()["features"]
    return column.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))


def _fit_ranking_model(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of trusted versus unlabelled rows, which ranks positives above negatives."""

    def compute_gradient(coefficients: np.ndarray) -> np.ndarray:
        positive_term = (
            sigmoid(-positives @ coefficients) @ positives / max(len(positives), 1)
        )
        return (
            sigmoid(unlabelled @ coefficients) @ unlabelled / len(unlabelled)
            - positive_term
        )

    return _descend(
        compute_gradient, np.zeros(unlabelled.shape[1]), ridge=0.01, steps=200
    )


def _estimate_prior(
    ranker: QualityModel, trusted: DataFrame, unlabelled: DataFrame
) -> float:
    """Estimate the class prior from the fractions of unlabelled and trusted rows at or above a score threshold.

    For a threshold that no negative reaches, the ratio of the two fractions equals the prior. The threshold is chosen
    to minimize the upper confidence bound of that ratio.
    """

    def count_at_or_above(rows: DataFrame) -> np.ndarray:
        counts = np.zeros(_SCORE_BINS + 1)
        for score_bin, count in (
            rows.groupBy(floor(ranker.score() * _SCORE_BINS)).count().collect()
        ):
            counts[score_bin] = count
        return counts[::-1].cumsum()

    pos_counts = count_at_or_above(trusted)
    unl_counts = count_at_or_above(unlabelled)
    if not pos_counts[-1]:
        return 0.5
    pos_fraction = pos_counts[pos_counts > 0] / pos_counts[-1]
    unl_fraction = unl_counts[pos_counts > 0] / unl_counts[-1]
    error_margin = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * total))
        for total in (pos_counts[-1], unl_counts[-1])
    )
    best_bin = np.argmin((unl_fraction + error_margin) / pos_fraction)
    return float(np.clip(unl_fraction[best_bin] / pos_fraction[best_bin], 0.01, 0.99))


def non_negative_risk(
    positive_stats: np.ndarray, unlabelled_stats: np.ndarray, prior: float
) -> np.ndarray:
    """Return the non-negative PU risk under the sigmoid loss, followed by its gradient.

    Each input array holds a mean score followed by its gradient. If the estimated loss on negatives is below zero, the
    model has overfitted, and the returned gradient drives that loss back towards zero.
    """
    positive_risk = -prior * positive_stats
    negative_risk = unlabelled_stats - prior * positive_stats
    positive_risk[0] += prior
    return (
        positive_risk + negative_risk
        if negative_risk[0] >= 0
        else np.append(positive_risk[0], -negative_risk[1:])
    )


def _mean_score_and_gradient(rows: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    scores = sigmoid(rows @ coefficients)
    return np.append(scores.mean(), (scores * (1 - scores)) @ rows / len(rows))


def _distributed_mean_score_and_gradient(
    rows: DataFrame, model: QualityModel
) -> np.ndarray:
    inputs = [*(f"features[{i}]" for i in range(len(FEATURES))), "1"]
    means = ["avg(score)", *(f"avg(score * (1 - score) * {term})" for term in inputs)]
    return np.round(
        rows.select("features", model.score().alias("score"))
        .selectExpr(*means)
        .first(),
        _ROUNDING_DIGITS,
    )


def _minimize_risk(
    risk_fn: Callable[[np.ndarray], np.ndarray], start: np.ndarray, ridge: float
) -> np.ndarray:
    """Run steepest descent with backtracking until even a small step fails to lower the risk by `_MIN_IMPROVEMENT`."""

    def compute_objective(coefficients: np.ndarray) -> np.ndarray:
        weights = np.append(coefficients[:-1], 0)
        return risk_fn(coefficients) + ridge * np.append(weights @ weights / 2, weights)

    best = start
    best_objective = compute_objective(start)
    step_size = 1.0
    while step_size > 0.1:
        trial = best - step_size * best_objective[1:] / (
            np.linalg.norm(best_objective[1:]) + 1e-12
        )
        if (trial_objective := compute_objective(trial))[0] < best_objective[
            0
        ] - _MIN_IMPROVEMENT:
            best, best_objective = trial, trial_objective
        else:
            step_size /= 3
    return best


def _descend(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    ridge: float,
    steps: int,
) -> np.ndarray:
    """Run Adam with linear learning rate decay. The last coefficient, the intercept, is not regularized."""
    coefficients = start.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(coefficients) + ridge * np.append(coefficients[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        coefficients -= 0.1 * (1 - step / steps) * direction
    return coefficients
