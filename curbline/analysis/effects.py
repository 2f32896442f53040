"""Arrest rate decomposition and matched-control comparison of violence after gun-possession arrests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from curbline.analysis.facts import filter_segment_facts
from curbline.functions.aggregates import sum_measures
from curbline.operators.joins import join_keyed_results
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize, materialize_with_metrics

_SEGMENT_KEY = ["community", "trans_id"]


def decompose_arrest_rate_change(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose the change in the violent arrest rate between the first year and the latest full year.

    For each community and offense type, `mix_effect` is the contribution of the change in its share of violent
    incidents and `rate_effect` that of the change in its own arrest rate, in percentage points. Each is weighted by
    the mean of the other quantity, so the effects sum to the citywide change (Kitagawa, JASA 50, 1955). A group
    missing from one year uses its rate from the other. The result is empty unless both years have violent incidents.
    """
    yearly_counts, year_metrics = materialize_with_metrics(
        filter_segment_facts(facts)
        .groupBy("year", "community", "primary_type")
        .agg(*sum_measures({"incidents": "is_violent", "arrests": "violent_arrests"})),
        years="collect_set(year)",
    )
    years = {
        "start": settings.years.first,
        "end": (
            sorted(year_metrics["years"])[-2]
            if len(year_metrics["years"]) > 1
            else "NULL"
        ),
    }
    measures = {
        f"{period}_{name}": f"IF(year = {year}, {column}, 0)"
        for period, year in years.items()
        for name, column in (("count", "incidents"), ("arrests", "arrests"))
    }
    group_counts, totals = materialize_with_metrics(
        yearly_counts.groupBy("community", "primary_type")
        .agg(*sum_measures(measures))
        .where("start_count + end_count > 0"),
        **{period: f"coalesce(sum({period}_count), 0)" for period in years},
    )
    share = {
        period: f"try_divide({period}_count, {totals[period]}L)" for period in years
    }
    observed_rate = {
        period: f"try_divide(100 * {period}_arrests, {period}_count)"
        for period in years
    }
    rate = {
        period: f"coalesce({observed_rate[period]}, {', '.join(observed_rate.values())})"
        for period in years
    }
    return group_counts.where(lit(all(totals[period] for period in years))).selectExpr(
        "*",
        f"({share['end']} - {share['start']}) * ({rate['start']} + {rate['end']}) / 2 AS mix_effect",
        f"({rate['end']} - {rate['start']}) * ({share['start']} + {share['end']}) / 2 AS rate_effect",
    )


def compare_violence_after_gun_arrests(facts: DataFrame, months: int = 6) -> DataFrame:
    """Compare each segment-month with a gun-possession arrest against matched control segments without one.

    Violent incidents are summed over pre- and post-periods of `months` months, which must lie fully within the data.
    Segment-months with such an arrest in the pre-period are excluded. Controls are all untreated segments in the same
    community with the same pre-period count, and `excess_after` is the post-period count minus the control mean.

    The panel is sparse: it only has rows for months near a segment's violent incidents or arrests. The remaining
    all-zero segment-months are counted by subtraction.
    """
    monthly_counts, month_bounds = materialize_with_metrics(
        filter_segment_facts(facts)
        .groupBy(*_SEGMENT_KEY, expr("12 * year + month(date) - 1 AS month"))
        .agg(*sum_measures({"violent": "is_violent", "arrests": "gun_poss_arrests"})),
        first="coalesce(min(month), 0)",
        last="coalesce(max(month), 0)",
    )
    window_measures = {
        "violent_before": "IF(lag > 0, violent, 0)",
        "violent_after": "IF(lag < 0, violent, 0)",
        "arrests_before": "IF(lag > 0, arrests, 0)",
        "arrests_now": "IF(lag = 0, arrests, 0)",
    }
    panel = materialize(
        monthly_counts.where("violent > 0 OR arrests > 0")
        .repartition(*_SEGMENT_KEY)
        .selectExpr("*", f"explode(sequence({-months}, {months})) AS lag")
        .withColumn("month", expr("month + lag"))
        .where(
            col("month").between(
                month_bounds["first"] + months, month_bounds["last"] - months
            )
        )
        .groupBy(*_SEGMENT_KEY, "month")
        .agg(*sum_measures(window_measures))
        .selectExpr("*", "IF(arrests_before = 0, arrests_now > 0, NULL) AS treated")
    )

    stratum_key = ["community", "month", "violent_before"]
    segments_per_community = monthly_counts.groupBy("community").agg(
        count_distinct("trans_id").alias("units")
    )
    inactive_count_sql = "IF(violent_before = 0, units - sum(listed) OVER (PARTITION BY community, month), 0)"
    controls = (
        panel.groupBy(stratum_key)
        .agg(
            count("*").alias("listed"),
            expr("count_if(treated) AS copies"),
            expr("count_if(NOT treated) AS listed_controls"),
            expr("sum(IF(NOT treated, violent_after, 0)) AS violence_on_controls"),
        )
        .join(segments_per_community, "community")
        .withColumn("control_count", expr(f"listed_controls + {inactive_count_sql}"))
        .where("copies > 0")
        .selectExpr(
            *stratum_key,
            "copies",
            "control_count",
            "try_divide(violence_on_controls, control_count) AS mean",
        )
    )
    return join_keyed_results(
        panel.where("treated"), controls, stratum_key, "trans_id"
    ).selectExpr(
        *_SEGMENT_KEY,
        "format_string('%04d-%02d', month DIV 12, month % 12 + 1) AS year_month",
        *("violent_before", "violent_after", "control_count"),
        "mean AS control_after",
        "violent_after - mean AS excess_after",
    )
