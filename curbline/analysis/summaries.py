"""Counts, attributes and arrest rates by street segment and by community. Every tied fact row is counted.

All summaries accept either fact rows or the output of `preaggregate_facts`, so they can share one fact table scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from curbline.analysis.facts import ARREST_FLAGS, FACT_KEY, filter_segment_facts
from curbline.functions.aggregates import sum_measures, sum_columns
from curbline.functions.rates import community_rate, percent_rate, segment_rate
from curbline.operators.joins import find_hot_keys
from curbline.settings import DEFAULT_SETTINGS, Settings

# Summary attributes sourced from incidents, and those sourced from the matched streets and areas.
_INCIDENT_ATTRIBUTES = ("x", "y", "ward", "beat", "district")
_MAP_ATTRIBUTES = ("community", "logiclf", "pre_dir", "street_nam", "street_typ")

_MONTH_KEY = ("year_month", "year")
_HAS_CASE = "has_case"
_WHOLE_MONTH = "is_whole_month"
_SUM_COLUMNS = (
    *(
        "is_gun",
        "gun_possession",
        "is_robbery",
        "is_violent",
        "is_homicide",
        "is_agg_assault",
        "is_theft",
    ),
    *("violent_gun", "is_arrest", _HAS_CASE, *ARREST_FLAGS),
)
# Number of string bytes that fit in one bigint, after a leading sentinel 1 that preserves the length.
_PACKED_BYTES = 7

_COMMUNITY_COUNTS = {
    "total_incidents": _HAS_CASE,
    "violent_incidents": "is_violent",
    "gun_poss_count": "gun_possession",
    "total_arrests": "is_arrest",
    "violent_arrests": "violent_arrests",
    "gun_poss_arrests": "gun_poss_arrests",
}
_COVERAGE_MEASURES = {
    "pct_streets_with_gun_possession": "gun_poss_count",
    "pct_streets_with_gun_possession_arrest": "gun_poss_arrests",
    "pct_streets_with_violent_incident": "violent_incidents",
    "pct_streets_with_violent_arrest": "violent_arrests",
}


def select_countable_facts(facts: DataFrame) -> DataFrame:
    """Apply `filter_segment_facts` and add `has_case`. Totals count rows with a case number, including duplicates."""
    if _HAS_CASE in facts.columns:
        return facts
    return filter_segment_facts(facts).withColumn(
        _HAS_CASE, expr("int(case_number IS NOT NULL)")
    )


def preaggregate_facts(facts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate facts by street, area and `group_cols`, keeping the ordering keys needed to select first attributes.

    Aggregating a string column would force a sort-based aggregation. Strings are therefore used as grouping keys,
    except for case numbers of normal length, which are packed into two bigints and unpacked after the aggregation.
    """
    if _HAS_CASE in facts.columns:
        return facts

    def pack_case_number(chunk_index: int) -> str:
        chunk_sql = f"substring(binary(case_number), {chunk_index * _PACKED_BYTES + 1}, {_PACKED_BYTES})"
        return (
            f"bigint(conv(concat('1', hex({chunk_sql})), 16, 10)) AS case_{chunk_index}"
        )

    order_keys = {
        name: f"IF({name} IS NULL, NULL, incident_id)"
        for name in (*_INCIDENT_ATTRIBUTES, "case_number")
    }
    first_aggs = [
        f"min_by({name}, {order_keys[name]}) AS {name}" for name in _INCIDENT_ATTRIBUTES
    ]
    first_aggs += [
        f"min_by(case_{i}, {order_keys['case_number']}) AS case_{i}" for i in (0, 1)
    ]
    first_aggs += [
        "min(incident_id) AS incident_id",
        *(f"min({key}) AS {name}_from" for name, key in order_keys.items()),
    ]
    long_case_sql = f"IF(octet_length(case_number) > {2 * _PACKED_BYTES}, case_number, NULL) AS long_case"
    unpack_sql = (
        "string(unhex(concat(substring(hex(case_0), 2), substring(hex(case_1), 2))))"
    )
    return (
        select_countable_facts(facts)
        .selectExpr("*", pack_case_number(0), pack_case_number(1), long_case_sql)
        .groupBy(
            "trans_id",
            *group_cols,
            "street_id",
            "area_id",
            *_MAP_ATTRIBUTES,
            "long_case",
        )
        .agg(*sum_columns(_SUM_COLUMNS), *map(expr, first_aggs))
        .selectExpr(
            "* EXCEPT (long_case, case_0, case_1)",
            f"coalesce(long_case, {unpack_sql}) AS case_number",
        )
    )


def preaggregate_by_segment(facts: DataFrame) -> DataFrame:
    """Build a monthly pre-aggregate to persist and reuse, so that summaries do most of their aggregation map-side.

    Rows are partitioned by segment, with skewed segments salted by month. `is_whole_month` flags a row that is the
    only one for its segment and month.
    """
    segment_facts_df = filter_segment_facts(facts)
    hot_keys_df = find_hot_keys(segment_facts_df, ["trans_id"]).selectExpr(
        "trans_id", "true AS _crowded"
    )
    partitioned_df = (
        segment_facts_df.join(broadcast(hot_keys_df), "trans_id", "left")
        .withColumn("_share", expr("IF(_crowded, hash(year_month), 0)"))
        .repartition("trans_id", "_share")
    )
    is_only_row = expr("count(*) OVER (PARTITION BY trans_id, _share, year_month) = 1")
    return (
        preaggregate_facts(partitioned_df, ["_share", *_MONTH_KEY])
        .withColumn(_WHOLE_MONTH, is_only_row)
        .drop("_share")
    )


def _first_attributes(sql_template: str = "min_by({name}, {order})") -> list[Column]:
    """Build expressions for each attribute's first non-null value in pre-aggregated facts, ordered by the fact key."""
    order_keys = {
        **{name: f"{name}_from" for name in _INCIDENT_ATTRIBUTES},
        **{
            name: f"IF({name} IS NULL, NULL, struct({', '.join(FACT_KEY)}))"
            for name in _MAP_ATTRIBUTES
        },
        "case_number": "case_number_from",
    }
    return [
        expr(sql_template.format(name=name, order=key)).alias(name)
        for name, key in order_keys.items()
    ]


def _segment_rates(*rate_names: str) -> dict[str, Column]:
    operands = {
        "total_ar": ("total_arrests", "total_crimes"),
        "vi_ar": ("violent_arrests", "violent_count"),
        "gp_ar": ("gun_poss_arrests", "gun_poss_count"),
    }
    return {name: segment_rate(*operands[name]) for name in rate_names}


def segment_summary(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute incident counts, arrest counts, attributes and arrest rates per segment."""
    measures = {
        "gun_count": "is_gun",
        "gun_poss_count": "gun_possession",
        "robbery_count": "is_robbery",
        "violent_count": "is_violent",
        "homicide_count": "is_homicide",
        "agg_assault_count": "is_agg_assault",
        "theft_count": "is_theft",
        "viol_gun_count": "violent_gun",
        "total_crimes": _HAS_CASE,
        "gun_arrests": "gun_arrests",
        "gun_poss_arrests": settings.gun_arrest_column,
        "robbery_arrests": "robbery_arrests",
        "violent_arrests": "violent_arrests",
        "homicide_arrests": "homicide_arrests",
        "agg_assault_arrests": "agg_assault_arrests",
        "theft_arrests": "theft_arrests",
        "total_arrests": "is_arrest",
    }
    totals_df = (
        preaggregate_facts(facts)
        .groupBy("trans_id")
        .agg(*sum_measures(measures), *_first_attributes())
    )
    return totals_df.withColumns(_segment_rates("gp_ar", "vi_ar", "total_ar"))


def segment_month_summary(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute counts, attributes and arrest rates for each segment and month with at least one fact row."""
    measures = {
        "violent_count": "is_violent",
        "gun_poss_count": "gun_possession",
        "total_crimes": _HAS_CASE,
        "gun_poss_arrests": settings.gun_arrest_column,
        "violent_arrests": "violent_arrests",
        "total_arrests": "is_arrest",
    }

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        return df.groupBy("trans_id", *_MONTH_KEY).agg(
            *sum_measures(measures), *_first_attributes()
        )

    if _WHOLE_MONTH in facts.columns:
        count_cols = (
            col(source_col).alias(name) for name, source_col in measures.items()
        )
        attribute_cols = _first_attributes("IF({order} IS NULL, NULL, {name})")
        complete_months_df = facts.where(_WHOLE_MONTH).select(
            "trans_id", *_MONTH_KEY, *count_cols, *attribute_cols
        )
        totals_df = complete_months_df.unionByName(
            aggregate_by_month(facts.where(f"NOT {_WHOLE_MONTH}"))
        )
    else:
        totals_df = aggregate_by_month(preaggregate_facts(facts, _MONTH_KEY))
    return totals_df.withColumns(_segment_rates("total_ar", "vi_ar", "gp_ar"))


def get_street_count_measures(
    prefix: str, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, str]:
    """Map the six count columns of the per-segment exports to the fact columns they sum."""
    return {
        f"{prefix}_violent_count": "is_violent",
        f"{prefix}_gun_poss_count": "gun_possession",
        f"{prefix}_total_crimes": _HAS_CASE,
        f"{prefix}_violent_arrests": "violent_arrests",
        f"{prefix}_gun_poss_arrests": settings.gun_arrest_column,
        f"{prefix}_total_arrests": "is_arrest",
    }


def compute_monthly_street_counts(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the counts of `segment_month_summary` without its attributes and rates."""
    measures = get_street_count_measures("monthly", settings)
    return (
        select_countable_facts(facts)
        .groupBy("trans_id", "year_month", "year")
        .agg(*sum_measures(measures))
    )


def compute_yearly_street_counts(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute incident and arrest counts per segment and year."""
    return (
        select_countable_facts(facts)
        .groupBy("trans_id", "year")
        .agg(*sum_measures(get_street_count_measures("yearly", settings)))
    )


def summarize_community_streets(facts: DataFrame) -> DataFrame:
    """Compute counts and unrounded rates per community name and segment. Gun arrests are always possession-only."""
    return (
        select_countable_facts(facts)
        .groupBy("community", "trans_id")
        .agg(*sum_measures(_COMMUNITY_COUNTS))
        .withColumns(
            {
                "total_ar": community_rate("total_arrests", "total_incidents"),
                "vi_ar": community_rate("violent_arrests", "violent_incidents"),
                "gp_ar": community_rate("gun_poss_arrests", "gun_poss_count"),
            }
        )
    )


def summarize_neighborhoods(facts: DataFrame, communities: DataFrame) -> DataFrame:
    """Return each community's totals, boundary and percentage of active segments with a nonzero count per measure.

    If several areas share a name, the first boundary is used, ordered by segment, incident and area.
    Only its ID is carried through the aggregation; the geometry string is joined back afterwards.
    """
    boundaries_df = communities.where("geometry IS NOT NULL").selectExpr(
        "area_id", "geometry AS comm_geom"
    )
    rollup_aggs = sum_columns(_COMMUNITY_COUNTS)
    segment_totals_df = (
        select_countable_facts(facts)
        .groupBy("community", "trans_id", "area_id")
        .agg(
            *sum_measures(_COMMUNITY_COUNTS),
            F.min("incident_id").alias("first_incident"),
        )
        .join(
            boundaries_df.selectExpr("area_id", "true AS outlined"), "area_id", "left"
        )
        .groupBy("community", "trans_id")
        .agg(
            *rollup_aggs,
            expr(
                "min(IF(outlined, struct(trans_id, first_incident, area_id), NULL)) AS first_outline"
            ),
        )
    )
    community_totals_df = segment_totals_df.groupBy("community").agg(
        count("*").alias("total_streets"),
        *rollup_aggs,
        expr("min(first_outline).area_id AS area_id"),
        *(
            expr(f"count_if({measure} > 0) AS streets_with_{measure}")
            for measure in _COVERAGE_MEASURES.values()
        ),
    )
    return community_totals_df.join(boundaries_df, "area_id", "left").select(
        "community",
        "total_streets",
        *_COMMUNITY_COUNTS,
        "comm_geom",
        *(
            percent_rate(f"streets_with_{measure}", "total_streets").alias(name)
            for name, measure in _COVERAGE_MEASURES.items()
        ),
    )
