"""Arrest probability given offense, location type and time, for comparing arrest rates adjusted for case mix.

The model is a logistic regression. Feature hashing needs no vocabulary, so unseen or missing values still get a score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from curbline.analysis.locations import filter_incidents_by_year
from curbline.functions.text import normalize_key
from curbline.models.report import (
    MAX_ITERATIONS,
    FitResult,
    check_converged,
    report_metrics,
)
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize_with_metrics

_NUM_HASH_FEATURES = 2**15
_ERA_YEARS = 3

# Precision of the Gaussian prior on each coefficient (L2 regularization), which shrinks rare features toward zero.
_PRIOR_PRECISION = 4.0

_TEXT_INPUT_COLUMNS = ("primary_type", "description", "location_description")
_INPUT_COLUMNS = (*_TEXT_INPUT_COLUMNS, "domestic", "part_of_day", "era")

# Each distinct value of these column combinations becomes a binary feature, as does each word of the description.
_FEATURE_CROSSES = (
    "primary_type",
    "primary_type, description",
    "primary_type, era",
    "location_description",
    "domestic",
    "part_of_day",
)


def _with_input_columns(incidents: DataFrame, last_training_year: int) -> DataFrame:
    """Derive the model inputs. Eras count back from the last training year, and later years fall in the latest era."""
    text_columns = {
        name: coalesce(normalize_key(name), lit("")) for name in _TEXT_INPUT_COLUMNS
    }
    era = expr(f"greatest({last_training_year} - year(date), 0) DIV {_ERA_YEARS}")
    return incidents.withColumns(
        {**text_columns, "part_of_day": expr("hour(date) DIV 6"), "era": era}
    )


def _with_features(inputs: DataFrame) -> DataFrame:
    crosses_sql = ", ".join(
        f"concat_ws('|', '{columns}', {columns})" for columns in _FEATURE_CROSSES
    )
    words_sql = r"split(description, '[^\\p{L}]+')"
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        inputs.withColumn(
            "traits", expr(f"array_union(array({crosses_sql}), {words_sql})")
        )
    )


def train(
    incidents: DataFrame,
    model_path: str,
    last_training_year: int,
    max_passes: int = MAX_ITERATIONS,
) -> None:
    """Fit and save the model on incidents with a known `arrest`. Identical examples collapse into one weighted row."""
    examples = (
        _with_input_columns(incidents, last_training_year)
        .groupBy(*_INPUT_COLUMNS, "arrest")
        .agg(count("*").alias("weight"))
    )
    # One blank pseudo-example per class keeps the odds finite when the data is empty or has only one class.
    pseudo_examples = examples.sparkSession.range(2).selectExpr(
        "id = 1 AS arrest", "'' AS description", "1L AS weight"
    )
    examples, metrics = materialize_with_metrics(
        examples.unionByName(pseudo_examples, allowMissingColumns=True),
        weight="sum(weight)",
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / metrics["weight"],
        standardization=False,
        tol=1e-4,
    )
    model = regression.setMaxIter(max_passes).fit(
        _with_features(examples).withColumn("label", expr("double(arrest)"))
    )
    check_converged("the arrest regression", model.summary.totalIterations, max_passes)
    model.write().overwrite().save(model_path)


def score(incidents: DataFrame, model_path: str, last_training_year: int) -> DataFrame:
    """Predict each incident's arrest `probability` with the saved model, and return it with the actual outcome."""
    features = _with_features(_with_input_columns(incidents, last_training_year))
    scored = LogisticRegressionModel.load(model_path).transform(features)
    probability = vector_to_array("probability")[1].alias("probability")
    return scored.select("incident_id", col("arrest").alias("arrested"), probability)


def fit_arrest_likelihood(
    incidents: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    held_out_years: int = 3,
) -> FitResult:
    """Train on all but the last `held_out_years` years, save the model under `output`, and score the holdout set."""
    last_training_year = settings.years.last - held_out_years
    labeled = filter_incidents_by_year(incidents, settings).where("arrest IS NOT NULL")
    train(
        labeled.where(f"year <= {last_training_year}"),
        f"{output}/model",
        last_training_year,
    )
    scores, metrics = materialize_with_metrics(
        score(
            labeled.where(f"year > {last_training_year}"),
            f"{output}/model",
            last_training_year,
        ),
        mean_probability="avg(probability)",
        arrest_share="avg(int(arrested))",
    )
    area_under_roc = None
    if metrics["arrest_share"] not in (None, 0, 1):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        area_under_roc = evaluator.evaluate(
            scores.withColumn("label", expr("double(arrested)"))
        )
    return report_metrics(scores, output, area_under_roc=area_under_roc, **metrics)
