"""Predict next year's violent crime count for each street segment.

A Poisson regression is trained on earlier years, modeling each year's violent crime count from the segment's length
and prior crime history. That history includes other crime, since violent crime alone is too sparse on most segments
to rank them. The model also has year fixed effects, and predictions use the effect of the latest training year.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, explode, expr, lit

from curbline.analysis.streets import parse_street_network
from curbline.models.report import (
    MAX_ITERATIONS,
    FitResult,
    check_converged,
    report_metrics,
)
from curbline.operators.ordering import with_row_number
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize_with_metrics

_DECAY = 0.85

# Added to a yearly rate before the log transform, to avoid log(0) for segments with no prior crime.
_RATE_FLOOR = 0.05

# Round predictions so that floating-point differences from task aggregation order cannot change a rank.
_PREDICTION_DIGITS = 6


def _build_segment_features(
    yearly_counts: DataFrame,
    streets: DataFrame,
    target_years: range,
    settings: Settings,
) -> DataFrame:
    """Return one row per segment and `target` year.

    `traits` holds the features built from prior years, and `actual` is the label: that year's violent crime count.
    """
    histories = yearly_counts.groupBy("trans_id").agg(
        expr("sort_array(collect_list(struct(*))) AS years")
    )
    streets_by_segment = parse_street_network(
        streets.where("trans_id IS NOT NULL"), settings
    ).groupBy("trans_id")

    def sum_over_years_sql(term: str) -> str:
        return f"coalesce(aggregate(years, 0D, (total, y) -> total + {term}), 0)"

    def log_rate_sql(count_col: str) -> str:
        weighted_sum = sum_over_years_sql(
            f"IF(y.year < target, ({count_col}) * pow({_DECAY}D, target - 1 - y.year), 0)"
        )
        total_weight = (
            f"(1 - pow({_DECAY}D, target - {settings.years.first})) / (1 - {_DECAY}D)"
        )
        return f"ln({_RATE_FLOOR}D + {weighted_sum} / ({total_weight}))"

    year_indicators = [f"double(target = {year})" for year in target_years[:-2]]
    count_cols = (
        "y.yearly_violent_count",
        "y.yearly_total_crimes",
        "y.yearly_gun_poss_count",
    )
    return (
        streets_by_segment.agg(expr("coalesce(sum(bigint(length_m)), 0) AS metres"))
        .join(histories, "trans_id", "left")
        .withColumn("target", explode(lit(list(target_years))))
        .selectExpr(
            "trans_id",
            "target",
            f"array({', '.join([*map(log_rate_sql, count_cols), 'ln(1 + metres)', *year_indicators])}) AS traits",
            f"bigint({sum_over_years_sql('IF(y.year = target, y.yearly_violent_count, 0)')}) AS actual",
        )
    )


def segment_risk(
    yearly_counts: DataFrame,
    streets: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_passes: int = MAX_ITERATIONS,
) -> FitResult:
    """Train on prior years, save the model under `output`, and score and rank segments for the last full year."""
    first_target_year = settings.years.first + 1
    holdout_year = settings.years.last - 1
    if first_target_year >= holdout_year:
        raise ValueError("a risk model needs a range of at least four years")
    features_df, metrics = materialize_with_metrics(
        _build_segment_features(
            yearly_counts, streets, range(first_target_year, holdout_year + 1), settings
        ),
        violence=f"sum(IF(target < {holdout_year}, actual, 0))",
        traits="coalesce(max(size(traits)), 1)",
    )
    train_df = features_df.where(f"target < {holdout_year}")
    if not metrics["violence"]:
        # With no violent crime, the maximum-likelihood rate is zero, which the log link cannot represent.
        # Train on one placeholder row instead to get an effectively equivalent model.
        zero_features_sql = f"array_repeat(0D, {metrics['traits']}) AS traits"
        train_df = streets.sparkSession.range(1).selectExpr(
            zero_features_sql, "1e-9D AS actual"
        )
    feature_cols = {"features": array_to_vector("traits")}
    regression = GeneralizedLinearRegression(
        family="poisson", labelCol="actual", regParam=1e-3, tol=1e-4, maxIter=max_passes
    )
    model = regression.fit(train_df.withColumns(feature_cols))
    check_converged("the risk regression", model.summary.numIterations, max_passes)
    model.write().overwrite().save(f"{output}/model")
    holdout_df = features_df.where(f"target = {holdout_year}").withColumns(feature_cols)
    predictions = GeneralizedLinearRegressionModel.load(f"{output}/model").transform(
        holdout_df
    )

    risk_scores = predictions.selectExpr(
        "trans_id",
        f"round(prediction, {_PREDICTION_DIGITS}) AS expected_violent",
        "actual",
    )
    num_segments = metrics["rows"] // (holdout_year + 1 - first_target_year)
    in_top_quintile = f"risk_rank <= {math.ceil(num_segments / 5)}"
    ranked, quality = materialize_with_metrics(
        with_row_number(
            risk_scores, "risk_rank", [desc("expected_violent"), asc("trans_id")]
        ).selectExpr(
            "trans_id", "expected_violent", "risk_rank", "actual AS actual_violent"
        ),
        share_on_top_fifth=f"try_divide(sum(IF({in_top_quintile}, actual_violent, 0)), sum(actual_violent))",
        expected_total="sum(expected_violent)",
        actual_total="sum(actual_violent)",
    )
    return report_metrics(ranked, output, **quality)
