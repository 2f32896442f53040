"""Executor-side background rate estimation, run in each iteration of the fit in `curbline.models.contagion`."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIT_SCHEMA = (
    "street_id long, background double, slope array<double>, curvature array<double>"
)


def fit_backgrounds(
    batches: Iterator[pd.DataFrame], strengths: np.ndarray, days_at_risk: float
) -> Iterator[pd.DataFrame]:
    """Estimate each street's `background` rate given the strengths, and its contribution to the Newton step.

    Each input row has `certain`, the count of incidents known to be background, and `exposed`, a flattened array with
    the incident count, seasonal factor and per-channel exposure of every other day with incidents. `slope` and
    `curvature` are the gradient and negative Hessian of those days' log-likelihood with respect to the strengths.
    """
    for streets in batches:
        yield _fit_background_rates(streets, strengths, days_at_risk)


def _fit_background_rates(
    streets: pd.DataFrame, strengths: np.ndarray, days_at_risk: float
) -> pd.DataFrame:
    values_per_day = 2 + len(strengths)
    days = np.concatenate([np.empty(0), *streets.exposed]).reshape(-1, values_per_day)
    incidents = days[:, 0]
    season = days[:, 1]
    exposure = days[:, 2:]
    street_idx = np.repeat(
        np.arange(len(streets)), streets.exposed.map(len) // values_per_day
    )
    known_background = streets.certain.to_numpy()
    contagion = exposure @ strengths

    def sum_by_street(values: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(streets), *values.shape[1:]))
        np.add.at(totals, street_idx, values)
        return totals

    # Expectation-maximization, initialized by treating every incident as background.
    background = (known_background + sum_by_street(incidents)) / days_at_risk
    previous = 0.0
    while not np.allclose(background, previous, rtol=1e-8, atol=0):
        rate = background[street_idx] * season + contagion
        expected_count = known_background + background * sum_by_street(
            incidents * season / rate
        )
        background, previous = expected_count / days_at_risk, background

    weighted_exposure = (incidents / rate**2)[:, None] * exposure
    neg_hessian = sum_by_street(weighted_exposure[:, :, None] * exposure[:, None, :])
    # Profile out the background (Schur complement): it falls as the strengths grow, which reduces the curvature.
    cross_terms = sum_by_street(weighted_exposure * season[:, None])
    background_curvature = known_background / background**2 + sum_by_street(
        incidents * (season / rate) ** 2
    )
    neg_hessian -= (
        cross_terms[:, :, None]
        * cross_terms[:, None, :]
        / background_curvature[:, None, None]
    )
    return streets[["street_id"]].assign(
        background=background,
        slope=list(sum_by_street(weighted_exposure * rate[:, None])),
        curvature=list(neg_hessian.reshape(len(streets), -1)),
    )
