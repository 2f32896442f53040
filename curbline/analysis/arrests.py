"""Arrest feed analyses: charge counts, time to arrest, and reconciliation against the incident arrest flag.

Case numbers are trimmed and upper-cased before comparison. Arrest rows with the same `arrest_id` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit

from curbline.analysis.locations import filter_incidents_by_year
from curbline.functions.calendar import SECONDS_PER_DAY, seconds_between, year_month
from curbline.functions.text import normalize_key
from curbline.operators.joins import spread_join
from curbline.operators.ordering import with_next_event, with_running_total
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize

ARREST_WINDOW_DAYS = 30


def normalize_case_numbers(df: DataFrame) -> DataFrame:
    """Normalize `case_number` and drop rows where it is missing."""
    return df.withColumn("case_number", normalize_key("case_number")).where(
        "case_number IS NOT NULL"
    )


def reconcile_arrest_flags(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """Return the cases where the incident and arrest feeds disagree on whether an arrest was made."""
    incidents_by_case = (
        normalize_case_numbers(incidents)
        .groupBy("case_number")
        .agg(
            count("*").alias("incident_count"),
            expr("bool_or(arrest IS TRUE) AS flagged"),
            F.min("date").alias("first_date"),
        )
    )
    bookings_by_case = (
        normalize_case_numbers(arrests)
        .groupBy("case_number")
        .agg(
            count_distinct("arrest_id").alias("booking_count"),
            F.min("arrest_date").alias("first_arrest_date"),
        )
    )
    return (
        incidents_by_case.join(bookings_by_case, "case_number", "full")
        .selectExpr(
            "case_number",
            "CASE WHEN flagged IS NULL THEN 'booking_without_incident'"
            " WHEN flagged AND booking_count IS NULL THEN 'flag_without_booking'"
            " WHEN NOT flagged AND booking_count IS NOT NULL THEN 'booking_without_flag' END AS finding",
            "coalesce(incident_count, 0) AS incident_count",
            "coalesce(booking_count, 0) AS booking_count",
            "first_date",
            "first_arrest_date",
        )
        .where("finding IS NOT NULL")
    )


def time_to_arrest(
    incidents: DataFrame, arrests: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count incidents with a booking and compute the exact median and p90 time to arrest, per year and offense type.

    Time to arrest is measured to the first booking for the same case at or after the incident timestamp.
    """
    group_columns = ["year", "offense_type"]
    typed_incidents = filter_incidents_by_year(incidents, settings).withColumn(
        "offense_type", coalesce(normalize_key("primary_type"), lit("UNKNOWN"))
    )
    case_events = (
        normalize_case_numbers(typed_incidents)
        .groupBy(*group_columns, "case_number", "date")
        .agg(count("*").alias("incidents"))
    )
    bookings = normalize_case_numbers(arrests).where("arrest_date IS NOT NULL")
    wait_histogram = materialize(
        with_next_event(case_events, bookings, "case_number", "date", "arrest_date")
        .where("arrest_date IS NOT NULL")
        .groupBy(*group_columns, seconds_between("date", "arrest_date").alias("wait"))
        .agg(F.sum("incidents").alias("incidents"))
    )
    booked_counts = wait_histogram.groupBy(*group_columns).agg(
        F.sum("incidents").alias("booked")
    )
    percentiles = (
        with_running_total(
            wait_histogram, "up_to", "incidents", ["wait"], by=group_columns
        )
        .join(booked_counts, group_columns)
        .groupBy(*group_columns, "booked")
        .agg(
            expr(
                f"sum(IF(wait <= {ARREST_WINDOW_DAYS * SECONDS_PER_DAY}, incidents, 0)) AS booked_30d"
            ),
            expr("min(wait) FILTER (WHERE 2 * up_to >= booked) AS median_seconds"),
            expr("min(wait) FILTER (WHERE 10 * up_to >= 9 * booked) AS p90_seconds"),
        )
    )
    incident_counts = typed_incidents.groupBy(*group_columns).agg(
        count("*").alias("incident_count")
    )
    return incident_counts.join(percentiles, group_columns, "left").fillna(
        0, ["booked", "booked_30d"]
    )


def join_arrests_within_window(
    incidents: DataFrame, bookings: DataFrame, days: int = ARREST_WINDOW_DAYS
) -> DataFrame:
    """Range-join incidents to bookings with the same normalized case number in the next `days` days, inclusive.

    The join key includes a time bucket of that width, so the cost scales with the number of matching pairs even when
    a case number is reused throughout the feeds.
    """
    bucket_template = f"floor(unix_date(CAST({{}} AS DATE)) / {days})"
    incident_bucket_sql = bucket_template.format("date")
    bucketed_incidents = incidents.select(
        "incident_id", "case_number", "date"
    ).selectExpr(
        "*",
        f"explode(array({incident_bucket_sql}, {incident_bucket_sql} + 1)) AS period",
    )
    bucketed_bookings = bookings.withColumn(
        "period", expr(bucket_template.format("arrest_date"))
    )
    return (
        spread_join(
            bucketed_incidents,
            bucketed_bookings,
            ["case_number", "period"],
            "incident_id",
        )
        .where(f"arrest_date BETWEEN date AND date + INTERVAL {days} DAYS")
        .select(
            "incident_id",
            "arrest_id",
            "case_number",
            "date",
            "arrest_date",
            seconds_between("date", "arrest_date").alias("wait_seconds"),
        )
    )


def count_monthly_arrest_charges(
    arrests: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count bookings per month and charge, with subtotals for lead (first-listed) charges and felony bookings."""
    charges_sql = r"filter(transform(split(upper(charges), '\\|'), entry -> trim(entry)), entry -> entry != '')"
    return (
        arrests.where(settings.years.holds("arrest_date"))
        .select(
            "arrest_id",
            year_month("arrest_date").alias("year_month"),
            "charge_type",
            "charges",
        )
        .distinct()
        .selectExpr(
            "year_month",
            "charge_type",
            f"posexplode(array_distinct({charges_sql})) AS (position, charge)",
        )
        .groupBy("year_month", "charge")
        .agg(
            count("*").alias("bookings"),
            expr("count_if(position = 0) AS lead_bookings"),
            expr("count_if(charge_type = 'F') AS felony_bookings"),
        )
    )
