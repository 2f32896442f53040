"""Model fit results, convergence checks and metric reporting."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

log = logging.getLogger(__name__)

# A fit that reaches this many iterations is treated as having failed to converge.
MAX_ITERATIONS = 1000


class ConvergenceError(RuntimeError):
    """A fit did not converge within the iteration limit. Nothing was saved or scored."""


def check_converged(model_name: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"{model_name} had not settled after {max_iterations} passes"
        )


@dataclass(frozen=True)
class FitResult:
    """A model's scored rows and quality metrics. A metric is None if there is too little data to compute it."""

    scores: DataFrame
    quality: dict[str, float | None]


def report_metrics(
    scores: DataFrame, output: str, **quality: float | None
) -> FitResult:
    """Log the quality metrics and write them to `output/quality` as one JSON record."""
    log.info("quality of the model at %s: %s", output, quality)
    metrics_df = scores.sparkSession.range(0, 1, numPartitions=1).select(
        *(lit(value).cast("double").alias(name) for name, value in quality.items())
    )
    metrics_df.write.json(f"{output}/quality", mode="overwrite", ignoreNullFields=False)
    return FitResult(scores, quality)
