"""Data quality checks for the published figures: excluded, duplicate, mislocated and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    isnull,
    lit,
    when,
    year,
)

from curbline.analysis.arrests import normalize_case_numbers
from curbline.analysis.facts import select_named_areas, filter_segment_facts
from curbline.analysis.locations import (
    SITE_KEY,
    StreetIndex,
    is_valid_location,
    aggregate_incident_sites,
)
from curbline.analysis.offenses import classify_incidents_in_range
from curbline.analysis.series import get_total_measures
from curbline.functions.aggregates import sum_measures, sum_columns
from curbline.functions.calendar import calendar_months_between, year_month
from curbline.functions.offenses import classify_offenses
from curbline.functions.projection import with_projected_point
from curbline.functions.rates import percent_rate
from curbline.functions.text import normalize_key
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.csv_feed import PROBLEMS, Download


def compare_gun_arrest_definitions(facts: DataFrame) -> DataFrame:
    """Compare gun-possession arrest rates per community and year, using all gun arrests versus possession arrests only."""
    measures = {
        "gun_poss_count": "gun_possession",
        "any_gun_arrests": "gun_arrests",
        "possession_arrests": "gun_poss_arrests",
        "extra_arrests": "gun_arrests - gun_poss_arrests",
    }
    rates = {
        f"{basis}_rate": percent_rate(f"{basis}_arrests", "gun_poss_count")
        for basis in ("any_gun", "possession")
    }
    return (
        filter_segment_facts(facts)
        .groupBy("community", "year")
        .agg(*sum_measures(measures))
        .withColumns(rates)
    )


def compute_tie_overcount(facts: DataFrame) -> DataFrame:
    """Compute the yearly overcount caused by counting an incident on every street that ties for nearest."""
    return (
        filter_segment_facts(facts)
        .groupBy("incident_id", "year", "is_violent")
        .agg(count("*").alias("row_count"))
        .groupBy("year")
        .agg(
            F.sum("row_count").alias("fact_rows"),
            count("*").alias("incident_count"),
            expr("count_if(row_count > 1) AS tied_incidents"),
            F.max("row_count").alias("max_rows"),
            *sum_measures(
                {
                    "violent_published": "is_violent * row_count",
                    "violent_once": "is_violent",
                }
            ),
        )
        .selectExpr(
            "*",
            "try_divide(100 * (violent_published - violent_once), violent_once) AS violent_inflation_pct",
        )
    )


def compute_monthly_coverage(
    facts: DataFrame, arrests: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each month's published totals with distinct counts of incidents, streets, areas and arrest records."""
    distinct_counts = (
        count_distinct(f"{entity}_id").alias(f"{entity}_count")
        for entity in ("incident", "street", "area")
    )
    monthly_totals = (
        filter_segment_facts(facts)
        .groupBy("year_month")
        .agg(*sum_measures(get_total_measures(settings)), *distinct_counts)
    )
    monthly_arrests = arrests.groupBy(
        year_month("arrest_date").alias("year_month")
    ).agg(count_distinct("arrest_id").alias("arrest_records"))
    return monthly_totals.join(monthly_arrests, "year_month", "left").fillna(
        0, ["arrest_records"]
    )


def audit_incident_files(
    download: Download, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each incident file's records by status: invalid, out of range or loaded.

    Loaded records are also checked for duplicate IDs and for a year that differs from the one in the file name.
    """
    status = coalesce(
        "problem", when(settings.years.holds("date"), "loaded"), lit("out_of_range")
    )
    file_year = (
        "try_cast(regexp_extract(file_name, '(?<![0-9])[0-9]{4}(?![0-9])', 0) AS INT)"
    )
    counts = (
        download.records.withColumn("fate", status)
        .withColumn("loaded_id", expr("IF(fate = 'loaded', incident_id, NULL)"))
        .groupBy("file_name")
        .agg(
            count("*").alias("record_count"),
            *(
                expr(f"count_if(fate = '{name}') AS {name}")
                for name in (*PROBLEMS, "out_of_range", "loaded")
            ),
            expr(
                f"count_if(fate = 'loaded' AND year(date) != {file_year}) AS misfiled"
            ),
            expr("count(loaded_id) - count(DISTINCT loaded_id) AS repeated_ids"),
        )
    )
    return download.file_names.join(counts, "file_name", "left").fillna(0)


def build_exclusion_funnel(
    incidents: DataFrame,
    streets: DataFrame,
    communities: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count incidents per year (0 if undated) and outcome: counted in the published totals, or the exclusion reason."""
    matched_sites = (
        StreetIndex(streets, settings)
        .nearest(aggregate_incident_sites(incidents, settings))
        .groupBy(*SITE_KEY)
        .agg(expr("bool_or(trans_id IS NOT NULL) AS on_segment"))
    )
    area_numbers = (
        select_named_areas(communities)
        .selectExpr("community_area", "true AS in_community")
        .distinct()
    )
    measures = {
        "incident_count": "1",
        "violent_count": "is_violent",
        "gun_poss_count": "gun_possession",
    }
    site_counts = (
        classify_offenses(incidents, settings.rules)
        .groupBy(year("date").alias("year"), *SITE_KEY, "community_area")
        .agg(*sum_measures(measures))
    )
    outcome = (
        when(isnull("year"), "no_date")
        .when(
            expr(f"year NOT BETWEEN {settings.years.first} AND {settings.years.last}"),
            "out_of_range",
        )
        .when(isnull("x"), "no_point")
        .when(~is_valid_location(settings), "failed_geocode")
        .when(isnull("on_segment"), "no_street")
        .when(isnull("in_community"), "no_community")
        .when(col("on_segment"), "counted")
        .otherwise("no_segment_id")
    )
    return (
        with_projected_point(site_counts, settings.zone)
        .join(matched_sites, list(SITE_KEY), "left")
        .join(area_numbers, "community_area", "left")
        .groupBy(expr("coalesce(year, 0) AS year"), outcome.alias("outcome"))
        .agg(*sum_columns(measures))
    )


def find_duplicate_case_numbers(incidents: DataFrame) -> DataFrame:
    """Find cases with multiple records, separating duplicates (same time, offense and location) from distinct variants."""
    return (
        normalize_case_numbers(incidents)
        .groupBy("case_number", "date", "primary_type", "description", *SITE_KEY)
        .agg(count("*").alias("records"), F.min("incident_id").alias("incident_id"))
        .groupBy("case_number")
        .agg(
            F.sum("records").alias("record_count"),
            count("*").alias("variant_count"),
            expr("sum(records - 1) AS double_entries"),
            F.min("incident_id").alias("first_incident_id"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .where("record_count > 1")
    )


def find_placeholder_geocodes(
    incidents: DataFrame, settings: Settings = DEFAULT_SETTINGS, min_blocks: int = 5
) -> DataFrame:
    """Find points reported for at least `min_blocks` distinct blocks.

    A point shared by more blocks than meet at an intersection is likely a geocoder fallback.
    """
    points = (
        incidents.dropna(subset=list(SITE_KEY))
        .groupBy(*SITE_KEY, normalize_key("block").alias("block"), "beat")
        .agg(count("*").alias("incidents"), F.min("incident_id").alias("incident_id"))
        .groupBy(*SITE_KEY)
        .agg(
            F.min("incident_id").alias("first_incident_id"),
            F.sum("incidents").alias("incident_count"),
            count_distinct("block").alias("block_count"),
            count_distinct("beat").alias("beat_count"),
        )
        .where(f"block_count >= {min_blocks}")
    )
    return with_projected_point(points, settings.zone).select(
        "first_incident_id",
        *SITE_KEY,
        "incident_count",
        "block_count",
        "beat_count",
        (~is_valid_location(settings)).alias("already_dropped"),
    )


def build_reporting_delay_profile(
    incidents: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each month's incidents by publication delay in months, with the cumulative count and share."""
    month_window = Window.partitionBy("year_month")
    delay = greatest(calendar_months_between("date", "updated_on"), lit(0))
    return (
        classify_incidents_in_range(incidents, settings)
        .groupBy(year_month("date").alias("year_month"), delay.alias("delay_months"))
        .agg(
            count("*").alias("incident_count"),
            F.sum("is_violent").alias("violent_count"),
        )
        .withColumn(
            "known_count",
            F.sum("incident_count").over(month_window.orderBy("delay_months")),
        )
        .withColumn(
            "known_share",
            col("known_count") / F.sum("incident_count").over(month_window),
        )
    )
