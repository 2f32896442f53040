"""Confidence intervals for the yearly violent arrest rate, from a cluster bootstrap over street segments.

Segments with equal counts are interchangeable, so sampling n of them with replacement is one multinomial draw over
the histogram of counts. The cost scales with the size of that histogram rather than the number of segments. Sampling
is distributed across tasks in two exact stages: draws are first allocated to the shards of the histogram, which every
shard computes identically from a shared seed, and then to the rows within each shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr

from curbline.sources.scratch import materialize


def arrest_rate_intervals(
    yearly_counts: DataFrame, resamples: int = 2000, seed: int = 0, shards: int = 8
) -> DataFrame:
    """Return each year's arrest rate in percent, with its standard error and 95% percentile interval.

    `yearly_counts` is the output of `compute_yearly_street_counts`.
    """

    def resample_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["violent", "arrests"])
        year = int(shard.year.iloc[0])
        shard_id = int(shard.shard.iloc[0])
        sizes = np.asarray(shard.shard_sizes.iloc[0])
        shard_draws = np.random.default_rng([seed, year]).multinomial(
            sizes.sum(), sizes / sizes.sum(), resamples
        )[:, shard_id]
        row_draws = np.random.default_rng([seed, year, 1 + shard_id]).multinomial(
            shard_draws, shard.segments / sizes[shard_id]
        )
        totals = {
            name: row_draws @ shard[name].to_numpy() for name in ("violent", "arrests")
        }
        return pd.DataFrame({"year": year, "resample": np.arange(resamples), **totals})

    histogram = materialize(
        yearly_counts.where("yearly_violent_count > 0")
        .groupBy(
            "year",
            expr("yearly_violent_count AS violent"),
            expr("yearly_violent_arrests AS arrests"),
        )
        .agg(count("*").alias("segments"))
        .withColumn("shard", expr(f"pmod(xxhash64(violent, arrests), {shards})"))
    )
    yearly_stats = histogram.groupBy("year").agg(
        F.sum("segments").alias("segments"),
        expr("100 * sum(segments * arrests) / sum(segments * violent) AS vi_ar"),
        array(
            *(
                expr(f"sum(IF(shard = {shard_id}, segments, 0))")
                for shard_id in range(shards)
            )
        ).alias("shard_sizes"),
    )
    # Sort the rates before summing them, so the same input and seed give bit-identical results.
    bootstrap_rates = (
        histogram.join(yearly_stats.select("year", "shard_sizes"), "year")
        .groupBy("year", "shard")
        .applyInPandas(
            resample_shard, "year int, resample int, violent long, arrests long"
        )
        .groupBy("year", "resample")
        .agg(expr("100 * sum(arrests) / sum(violent) AS rate"))
        .groupBy("year")
        .agg(expr("sort_array(collect_list(rate)) AS rates"))
        .withColumn(
            "mean",
            expr(f"aggregate(rates, 0D, (total, rate) -> total + rate) / {resamples}"),
        )
    )
    tail_size = int(0.025 * resamples)
    return yearly_stats.join(bootstrap_rates, "year").selectExpr(
        *("year", "segments", "vi_ar"),
        f"sqrt(aggregate(rates, 0D, (total, rate) -> total + pow(rate - mean, 2)) / {resamples - 1}) AS std_error",
        f"rates[{tail_size}] AS rate_low",
        f"rates[{resamples - 1 - tail_size}] AS rate_high",
    )
