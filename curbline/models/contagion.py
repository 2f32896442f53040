"""A self-exciting (Hawkes) model that separates long-term risk from short-term contagion of violence across streets.

The expected number of violent incidents on a street and day is

    background(street) * season(month) + sum over channels of strength(channel) * exposure(channel, street, day)

with channels defined in `curbline.models.exposure`, so a strength is the expected number of follow-up incidents per
incident. The strengths are fitted by Newton's method. Each iteration is one scan in which tasks refit the background
rates of their own streets, so no per-street state is carried between iterations. Based on Mohler et al.,
"Self-exciting point process modeling of crime", JASA 106, 2011.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from curbline.analysis.network import find_junction_members
from curbline.functions.calendar import epoch_day
from curbline.models.backgrounds import FIT_SCHEMA, fit_backgrounds
from curbline.models.exposure import (
    CHANNELS,
    STREET_DAY_KEY,
    total_exposure_sql,
    with_exposure,
    with_seasonal_factor,
)
from curbline.models.report import (
    MAX_ITERATIONS,
    FitResult,
    check_converged,
    report_metrics,
)
from curbline.operators.joins import count_by_key, join_keyed_results
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize_with_metrics
from curbline.sources.tables import write_table

# Pseudo-count of incidents at the mean rate of all streets, which shrinks each background rate toward that mean.
_PRIOR_INCIDENTS = 0.5
_INITIAL_STRENGTH = 0.02
_MIN_STRENGTH = 1e-6
_TOLERANCE = 1e-4


def attribute_violence(
    facts: DataFrame,
    streets: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_passes: int = MAX_ITERATIONS,
) -> FitResult:
    """Decompose the rate at each violent incident into background and contagion, and label the more likely `origin`.

    An incident matched to several streets is assigned to the lowest street id. Each street's daily background rate is
    written to `output/background`, and the fitted strengths are reported with the evaluation metrics.
    """
    incidents, incident_metrics = materialize_with_metrics(
        facts.where("is_violent = 1")
        .groupBy("incident_id", "date")
        .agg(
            F.min("street_id").alias("street_id"),
            min_by("trans_id", "street_id").alias("trans_id"),
        )
        .withColumn("day", epoch_day("date")),
        first="coalesce(min(day), 0)",
        last="coalesce(max(day), 0)",
    )
    daily_counts = with_seasonal_factor(
        count_by_key(incidents, STREET_DAY_KEY),
        incident_metrics["first"],
        incident_metrics["last"],
        incident_metrics["rows"],
    )
    street_days, exposure_metrics = materialize_with_metrics(
        with_exposure(daily_counts, find_junction_members(streets, settings)),
        exposure=total_exposure_sql(incident_metrics["last"]),
    )
    histories, street_metrics = materialize_with_metrics(
        _build_street_histories(street_days)
    )
    prior_ratio = (
        _PRIOR_INCIDENTS * street_metrics["rows"] / max(incident_metrics["rows"], 1)
    )
    days_at_risk = (incident_metrics["last"] - incident_metrics["first"] + 1) * (
        1 + prior_ratio
    )

    strengths, iterations = _fit_strengths(
        histories, days_at_risk, np.array(exposure_metrics["exposure"]), max_passes
    )
    backgrounds = _fit_street_backgrounds(histories, strengths, days_at_risk).select(
        "street_id", "background"
    )
    rates = _decompose_rates(
        street_days, write_table(backgrounds, f"{output}/background"), strengths
    )
    attributed, metrics = materialize_with_metrics(
        join_keyed_results(incidents, rates, STREET_DAY_KEY, "incident_id").select(
            *("incident_id", "street_id", "trans_id", "date"),
            *("background_rate", "contagion_rate", "contagion_probability", "origin"),
        ),
        contagion_share="avg(contagion_probability)",
    )
    return report_metrics(
        attributed,
        output,
        **metrics,
        passes=iterations,
        **dict(zip(CHANNELS, strengths.tolist())),
    )


def _build_street_histories(street_days: DataFrame) -> DataFrame:
    """Aggregate to one row per street for `fit_backgrounds`. Incidents with no exposure are known to be background."""
    is_exposed = "array_max(exposure) > 0"
    day_values = "concat(array(double(copies), season), exposure)"
    return street_days.groupBy("street_id").agg(
        expr(f"{_PRIOR_INCIDENTS}D + sum(IF({is_exposed}, 0, copies)) AS certain"),
        expr(
            f"flatten(collect_list({day_values}) FILTER (WHERE {is_exposed})) AS exposed"
        ),
    )


def _fit_street_backgrounds(
    histories: DataFrame, strengths: np.ndarray, days_at_risk: float
) -> DataFrame:
    return histories.mapInPandas(
        partial(fit_backgrounds, strengths=strengths, days_at_risk=days_at_risk),
        FIT_SCHEMA,
    )


def _fit_strengths(
    histories: DataFrame,
    days_at_risk: float,
    total_exposure: np.ndarray,
    max_passes: int,
) -> tuple[np.ndarray, int]:
    """Return the non-negative maximum likelihood strengths and the number of iterations needed to converge."""
    num_channels = len(CHANNELS)
    terms = [f"slope[{i}]" for i in range(num_channels)] + [
        f"curvature[{i}]" for i in range(num_channels**2)
    ]
    strengths = np.full(num_channels, _INITIAL_STRENGTH)
    for iteration in count(1):
        fitted = _fit_street_backgrounds(
            histories.where("size(exposed) > 0"), strengths, days_at_risk
        )
        totals = np.array(
            fitted.selectExpr(*(f"coalesce(sum({term}), 0)" for term in terms)).first()
        )
        gradient = totals[:num_channels] - total_exposure
        neg_hessian = totals[num_channels:].reshape(num_channels, num_channels)

        # If a channel's univariate Newton step would cross zero, shrink it tenfold and exclude it from the joint step.
        is_free = strengths * np.diag(neg_hessian) + gradient > 0
        step = -strengths
        step[is_free] = np.linalg.lstsq(
            neg_hessian[np.ix_(is_free, is_free)], gradient[is_free], rcond=None
        )[0]
        strengths, previous = (
            np.maximum(strengths + step, np.maximum(strengths / 10, _MIN_STRENGTH)),
            strengths,
        )
        if np.abs(strengths - previous).max() < _TOLERANCE:
            return strengths, iteration
        check_converged("the contagion fit", iteration, max_passes)


def _decompose_rates(
    street_days: DataFrame, backgrounds: DataFrame, strengths: np.ndarray
) -> DataFrame:
    contagion = sum(
        col("exposure")[i] * strength for i, strength in enumerate(strengths.tolist())
    )
    return (
        street_days.join(backgrounds, "street_id")
        .withColumns(
            {
                "background_rate": expr("background * season"),
                "contagion_rate": contagion,
            }
        )
        .select(*STREET_DAY_KEY, "copies", "background_rate", "contagion_rate")
        .withColumn(
            "contagion_probability",
            expr("contagion_rate / (background_rate + contagion_rate)"),
        )
        .withColumn(
            "origin", expr("IF(contagion_probability > 0.5, 'contagion', 'background')")
        )
    )
