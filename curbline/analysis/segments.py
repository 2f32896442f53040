"""Distribution of violence and gun enforcement across street segments, and its change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    struct,
)

from curbline.analysis.facts import filter_segment_facts
from curbline.analysis.streets import get_distinct_segments, parse_street_network
from curbline.functions.aggregates import sum_measures
from curbline.functions.geojson import to_geojson_feature
from curbline.operators.ordering import top_n_per_group, with_running_total
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize_with_metrics

MAP_PROPERTIES = ("trans_id", "length_m", "violent_count", "violent_per_km", "shade")


def get_top_segments(community_streets: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` segments per community by violent incident count.

    `community_streets` is the output of `summarize_community_streets` and is read twice. Shares are relative to the
    community's total over all segments, not only those returned.
    """
    violent_segments = community_streets.where("violent_incidents > 0").select(
        "community",
        "trans_id",
        "violent_incidents",
        "violent_arrests",
        "total_incidents",
    )
    sort_order = [desc("violent_incidents"), desc("total_incidents"), asc("trans_id")]
    community_totals = violent_segments.groupBy("community").agg(
        F.sum("violent_incidents").alias("all_violent")
    )
    return (
        top_n_per_group(violent_segments, limit, "place", sort_order, by=["community"])
        .join(community_totals, "community")
        .selectExpr(
            "community",
            "place",
            *violent_segments.columns[1:],
            "violent_incidents / all_violent AS violent_share",
            "sum(violent_incidents) OVER (PARTITION BY community ORDER BY place) / all_violent AS running_share",
        )
    )


def compute_violence_concentration(
    yearly_counts: DataFrame, streets: DataFrame
) -> DataFrame:
    """Compute each year's Gini index and the fewest segments that account for 25% and 50% of violent incidents.

    Uses each year's histogram of segment counts, which for N violent incidents has fewer than sqrt(2N) + 1 rows.
    """
    year_window = Window.partitionBy("year")
    higher_values_window = year_window.orderBy(desc("value")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = (
        yearly_counts.groupBy("year", expr("yearly_violent_count AS value"))
        .agg(count("*").alias("segments"), F.sum("yearly_violent_count").alias("mass"))
        .withColumns(
            {
                "total": F.sum("mass").over(year_window),
                "segments_above": coalesce(
                    F.sum("segments").over(higher_values_window), lit(0)
                ),
                "mass_above": coalesce(
                    F.sum("mass").over(higher_values_window), lit(0)
                ),
                "network": get_distinct_segments(streets).select(count("*")).scalar(),
            }
        )
    )

    def count_segments_for_share(percent: int) -> Column:
        shortfall = f"({percent} * total - 100 * mass_above)"
        segments_needed = (
            f"segments_above + ({shortfall} + 100 * value - 1) DIV (100 * value)"
        )
        return expr(
            f"min(CASE WHEN {shortfall} BETWEEN 1 AND 100 * mass THEN {segments_needed} END) AS segments_for_{percent}"
        )

    # Over all unordered pairs, a value is added once for each smaller one and subtracted once for each greater one.
    pairwise_diff_sum = "sum(double(mass) * (network - 2 * segments_above - segments))"
    return histogram.groupBy("year").agg(
        F.max("network").alias("network_segments"),
        F.sum("mass").alias("violent_count"),
        expr("sum(IF(value > 0, segments, 0)) AS violent_segments"),
        count_segments_for_share(25),
        count_segments_for_share(50),
        expr(
            f"try_divide({pairwise_diff_sum}, double(max(network)) * sum(mass)) AS gini"
        ),
    )


def compute_enforcement_violence_overlap(facts: DataFrame) -> DataFrame:
    """Measure the overlap of segments with gun-possession arrests and segments with violence, per community and year."""
    return (
        filter_segment_facts(facts)
        .groupBy("community", "year", "trans_id")
        .agg(*sum_measures({"violent": "is_violent", "arrests": "gun_poss_arrests"}))
        .groupBy("community", "year")
        .agg(
            expr("count_if(violent > 0 AND arrests > 0) AS both_segments"),
            expr("count_if(violent > 0 AND arrests = 0) AS violent_only"),
            expr("count_if(violent = 0 AND arrests > 0) AS arrest_only"),
            expr("count_if(violent = 0 AND arrests = 0) AS neither"),
            expr("sum(arrests) AS possession_arrests"),
            expr(
                "try_divide(sum(IF(violent > 0, arrests, 0)), sum(arrests)) AS share_on_violent"
            ),
        )
        .withColumn(
            "overlap",
            expr(
                "try_divide(both_segments, both_segments + violent_only + arrest_only)"
            ),
        )
    )


def build_segment_year_panel(
    yearly_counts: DataFrame, streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a panel of every segment and year in the range, with zero-filled counts and change metrics."""
    count_columns = (
        "total_crimes",
        "violent_count",
        "gun_poss_count",
        "violent_arrests",
    )
    fields = ", ".join(f"yearly_{name}" for name in count_columns)
    years = expr(f"explode(sequence({settings.years.first}, {settings.years.last}))")
    segment_window = Window.partitionBy("trans_id").orderBy("year")
    last_violent_year = F.max(expr("IF(violent_count > 0, year, NULL)")).over(
        segment_window
    )
    # Missing years are filled in after the join, so that the full panel is never shuffled.
    counts_by_year = expr(
        f"map_from_entries(collect_list(struct(year, struct({fields})))) AS by_year"
    )
    return (
        get_distinct_segments(streets)
        .join(yearly_counts.groupBy("trans_id").agg(counts_by_year), "trans_id", "left")
        .withColumn("year", years)
        .selectExpr(
            "trans_id",
            "year",
            *(
                f"coalesce(by_year[year].yearly_{name}, 0) AS {name}"
                for name in count_columns
            ),
        )
        .withColumns(
            {
                "violent_change": col("violent_count")
                - lag("violent_count").over(segment_window),
                "violent_to_date": F.sum("violent_count").over(segment_window),
                "years_since_violent": col("year") - last_violent_year,
            }
        )
    )


def find_persistent_violent_segments(
    yearly_counts: DataFrame, min_years: int = 3
) -> DataFrame:
    """Find runs of at least `min_years` consecutive full years with violence on a segment. Reads `yearly_counts` twice."""
    # Gaps and islands: year minus row number is constant within a run, so it serves as the run ID.
    run_id = expr("year - row_number() OVER (PARTITION BY trans_id ORDER BY year)")
    return (
        yearly_counts.withColumn(
            "last_full_year", yearly_counts.selectExpr("max(year) - 1").scalar()
        )
        .where("yearly_violent_count > 0 AND year <= last_full_year")
        .withColumn("run", run_id)
        .groupBy("trans_id", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            expr("int(count(*)) AS run_years"),
            *sum_measures(
                {
                    "violent_count": "yearly_violent_count",
                    "violent_arrests": "yearly_violent_arrests",
                }
            ),
            expr("bool_or(year = last_full_year) AS ongoing"),
        )
        .where(f"run_years >= {min_years}")
        .drop("run")
    )


def segment_map(
    facts: DataFrame,
    streets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    shades: int = 5,
) -> DataFrame:
    """Return each segment with usable geometry, its `MAP_PROPERTIES` and a GeoJSON `feature` of those and all its lines.

    Segments with no violence or zero length get shade 0. The rest are binned into `shades` quantiles by violent
    incidents per kilometre, and equal values always get the same shade. A feature is a single value, so all lines
    of a segment must fit in one row.
    """
    violent_counts = (
        filter_segment_facts(facts)
        .groupBy("trans_id")
        .agg(F.sum("is_violent").alias("violent_count"))
    )
    # Sort so that the line order and the floating-point sum of lengths do not depend on the shuffle order.
    members = expr(
        "sort_array(collect_list(struct(street_id, length_m, lines))) AS members"
    )
    segments, metrics = materialize_with_metrics(
        parse_street_network(streets, settings)
        .where("usable AND trans_id IS NOT NULL")
        .groupBy("trans_id")
        .agg(members)
        .join(violent_counts, "trans_id", "left")
        .selectExpr(
            "trans_id",
            "aggregate(members.length_m, 0D, (total, length) -> total + length) AS length_m",
            "coalesce(violent_count, 0) AS violent_count",
            "to_json(named_struct('type', 'MultiLineString', 'coordinates', flatten(members.lines))) AS geometry",
        )
        .withColumn(
            "violent_per_km", expr("try_divide(1000 * violent_count, length_m)")
        ),
        shaded="count_if(violent_per_km > 0)",
    )
    histogram = (
        segments.where("violent_per_km > 0")
        .groupBy("violent_per_km")
        .agg(count("*").alias("segments"))
    )
    shade_lookup = with_running_total(
        histogram, "up_to", "segments", ["violent_per_km"]
    ).selectExpr(
        "violent_per_km",
        f"int(1 + {shades} * (up_to - segments) DIV {max(metrics['shaded'], 1)}) AS shade",
    )
    unshaded = segments.where("NOT coalesce(violent_per_km > 0, false)").withColumn(
        "shade", lit(0)
    )
    return (
        segments.join(shade_lookup, "violent_per_km")
        .where("violent_per_km > 0")
        .unionByName(unshaded)
        .select(
            *MAP_PROPERTIES,
            to_geojson_feature(struct(*MAP_PROPERTIES), col("geometry")).alias(
                "feature"
            ),
        )
    )
