"""Offense aggregations that need no spatial join: by reported area, by hour of the week and under rule changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower, try_divide

from curbline.analysis.locations import filter_incidents_by_year
from curbline.functions.aggregates import sum_measures, sum_columns
from curbline.functions.offenses import (
    OFFENSE_FLAGS,
    OffenseRules,
    classify_offenses,
    build_offense_flags,
)
from curbline.settings import DEFAULT_SETTINGS, Settings

AREA_LEVELS = ("district", "beat", "ward")
HOURS_PER_WEEK = 168


def classify_incidents_in_range(
    incidents: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the incidents in the year range, geocoded or not, with offense flags added."""
    return classify_offenses(
        filter_incidents_by_year(incidents, settings), settings.rules
    )


def _sum_by_flag(**templates: str) -> Column:
    """Build an aggregate array with one struct per offense flag: its name as `flag`, and the sum of each SQL template.

    `{flag}` in a template is replaced with the flag name. Flags are unpivoted after aggregation, because unpivoting
    first would multiply the row count by 15.
    """
    fields = "'{flag}' AS flag, " + ", ".join(
        f"sum({template}) AS {name}" for name, template in templates.items()
    )
    return expr(
        f"array({', '.join(f'struct({fields.format(flag=flag)})' for flag in OFFENSE_FLAGS)})"
    )


def rollup_offense_flags(
    incidents: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up yearly counts, arrests and shares per offense flag, citywide and by reported district, beat and ward."""
    arrest_measures = {
        f"{flag}_arrested": f"{flag} * is_arrest" for flag in OFFENSE_FLAGS
    }
    area_entries = ", ".join(
        f"'{level}', coalesce(string({level}), 'unknown')" for level in AREA_LEVELS
    )
    return (
        classify_incidents_in_range(incidents, settings)
        .groupBy("year", *AREA_LEVELS)
        .agg(
            count("*").alias("incidents"),
            *sum_columns(OFFENSE_FLAGS),
            *sum_measures(arrest_measures),
        )
        .selectExpr(
            "*",
            f"explode(map('city', 'all', {area_entries})) AS (area_level, area_code)",
        )
        .groupBy("area_level", "area_code", "year")
        .agg(
            F.sum("incidents").alias("incidents"),
            _sum_by_flag(flagged="{flag}", flagged_arrests="{flag}_arrested").alias(
                "flags"
            ),
        )
        .selectExpr("*", "inline(flags)")
        .where("flagged > 0")
        .selectExpr(
            "*",
            "flagged / incidents AS flag_share",
            "flagged_arrests / flagged AS arrest_rate",
        )
        .drop("incidents", "flags")
    )


def compute_rule_change_impact(
    incidents: DataFrame, new_rules: OffenseRules, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the incidents gained and lost per year and flag if `new_rules` replaced `settings.rules`."""
    flags = {
        f"{version}_{flag}": value
        for version, rules in (("old", settings.rules), ("new", new_rules))
        for flag, value in build_offense_flags(rules, "lowered").items()
    }
    return (
        filter_incidents_by_year(incidents, settings)
        .withColumn("lowered", lower("description"))
        .withColumns(flags)
        .groupBy("year")
        .agg(
            _sum_by_flag(
                old_count="old_{flag}",
                new_count="new_{flag}",
                kept="old_{flag} * new_{flag}",
            ).alias("flags")
        )
        .selectExpr("year", "inline(flags)")
        .selectExpr(
            "year",
            "flag",
            "old_count",
            "new_count",
            "new_count - kept AS gained",
            "old_count - kept AS lost",
        )
    )


def build_hour_weekday_profile(
    incidents: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count violent incidents and gun-possession arrests per district for all 168 hours of the week. Monday is day 1."""
    district_window = Window.partitionBy("district")
    return (
        classify_incidents_in_range(incidents, settings)
        .where("district IS NOT NULL")
        .groupBy("district", expr("24 * weekday(date) + hour(date) AS slot"))
        .agg(
            expr(
                "struct(sum(is_violent) AS violent, sum(gun_possession * is_arrest) AS arrests) AS counts"
            )
        )
        .groupBy("district")
        .agg(expr("map_from_entries(collect_list(struct(slot, counts))) AS week"))
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot")
        .selectExpr(
            "district",
            "int(slot DIV 24 + 1) AS day_of_week",
            "slot % 24 AS hour_of_day",
            "coalesce(week[slot].violent, 0) AS violent_count",
            "coalesce(week[slot].arrests, 0) AS gun_poss_arrests",
        )
        .withColumns(
            {
                "violent_share": try_divide(
                    "violent_count", F.sum("violent_count").over(district_window)
                ),
                "arrest_share": try_divide(
                    "gun_poss_arrests", F.sum("gun_poss_arrests").over(district_window)
                ),
            }
        )
    )
