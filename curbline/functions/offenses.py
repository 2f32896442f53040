"""Offense flags derived from an incident's type, description and domestic indicator."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from curbline.functions.literals import sql_text

OFFENSE_FLAGS = (
    "enforcement_driven",
    "domestic_battery",
    "domestic_violence",
    "simple_cannabis",
    "is_gun",
    "gun_possession",
    "crim_sex_offense",
    "is_agg_assault",
    "is_violent",
    "is_burglary",
    "is_homicide",
    "is_theft",
    "is_domestic",
    "is_robbery",
    "violent_gun",
)


@dataclass(frozen=True)
class OffenseRules:
    """Categories and keywords that define the offense flags. Create variants with `dataclasses.replace`.

    `*_types` match `primary_type` exactly. `*_words` are lowercase substrings matched anywhere in the
    description, so "dom" also matches "condominium" and "agg" also matches "non-aggravated".
    """

    # The defaults are the offense categories and description keywords used for the published figures.
    enforcement_types: tuple[str, ...] = (
        "CONCEALED CARRY LICENSE VIOLATION",
        "GAMBLING",
        "INTERFERENCE WITH PUBLIC OFFICER",
        "LIQUOR LAW VIOLATION",
        "NARCOTICS",
        "OBSCENITY",
        "OTHER NARCOTIC VIOLATION",
        "PROSTITUTION",
        "WEAPONS VIOLATION",
    )
    domestic_words: tuple[str, ...] = ("dom",)
    domestic_types: tuple[str, ...] = ("BATTERY", "ASSAULT", "CRIM SEXUAL ASSAULT")
    narcotics_types: tuple[str, ...] = ("NARCOTICS",)
    cannabis_descriptions: tuple[str, ...] = (
        "POSS: CANNABIS 30GMS OR LESS",
        "MANU/DEL:CANNABIS 10GM OR LESS",
    )
    cannabis_label: str = "NARCOTICS-CANNABIS"
    gun_words: tuple[str, ...] = ("gun", "firearm")
    possession_words: tuple[str, ...] = (
        "unlawful poss",
        "possession",
        "register",
        "report",
    )
    sex_offense_types: tuple[str, ...] = (
        "CRIM SEXUAL ASSAULT",
        "CRIMINAL SEXUAL ABUSE",
        "AGG CRIMINAL SEXUAL ABUSE",
    )
    assault_types: tuple[str, ...] = ("ASSAULT",)
    aggravated_words: tuple[str, ...] = ("agg",)
    not_aggravated_words: tuple[str, ...] = ()
    burglary_types: tuple[str, ...] = ("BURGLARY",)
    homicide_types: tuple[str, ...] = ("HOMICIDE",)
    theft_types: tuple[str, ...] = ("THEFT",)
    robbery_types: tuple[str, ...] = ("ROBBERY",)
    clean_types: bool = False

    def revised(self) -> OffenseRules:
        """Return a copy that normalizes types, accepts an alternate category spelling and excludes "non-aggravated"."""
        alternate_spellings = ("CRIMINAL SEXUAL ASSAULT",)
        return replace(
            self,
            clean_types=True,
            domestic_types=self.domestic_types + alternate_spellings,
            sex_offense_types=self.sex_offense_types + alternate_spellings,
            not_aggravated_words=self.not_aggravated_words + ("non-agg",),
        )


def _sql_in(expr: str, values: Sequence[str]) -> str:
    return f"{expr} IN ({', '.join(map(sql_text, values))})" if values else "false"


def build_offense_flags(
    rules: OffenseRules, lower_description_col: str
) -> dict[str, Column]:
    """Build a 0/1 expression for each flag, given the lowercased description column. Nulls never match."""

    def type_in(types: Sequence[str]) -> str:
        return _sql_in(
            "upper(trim(primary_type))" if rules.clean_types else "primary_type", types
        )

    def contains_any(keywords: Sequence[str]) -> str:
        return f"({' OR '.join(f'contains({lower_description_col}, {sql_text(keyword)})' for keyword in keywords) or 'false'})"

    is_gun = contains_any(rules.gun_words)
    is_agg_assault = f"({type_in(rules.assault_types)} AND {contains_any(rules.aggravated_words)} AND NOT {contains_any(rules.not_aggravated_words)})"
    is_violent = f"({type_in(rules.robbery_types + rules.homicide_types + rules.sex_offense_types)} OR {is_agg_assault})"
    predicates = {
        "enforcement_driven": type_in(rules.enforcement_types),
        "domestic_battery": contains_any(rules.domestic_words),
        "domestic_violence": f"(domestic AND {type_in(rules.domestic_types)}) OR {contains_any(rules.domestic_words)}",
        "simple_cannabis": f"{type_in(rules.narcotics_types)} AND {_sql_in('description', rules.cannabis_descriptions)}",
        "is_gun": is_gun,
        "gun_possession": f"{is_gun} AND {contains_any(rules.possession_words)}",
        "crim_sex_offense": type_in(rules.sex_offense_types),
        "is_agg_assault": is_agg_assault,
        "is_violent": is_violent,
        "is_burglary": type_in(rules.burglary_types),
        "is_homicide": type_in(rules.homicide_types),
        "is_theft": type_in(rules.theft_types),
        "is_domestic": "domestic",
        "is_robbery": type_in(rules.robbery_types),
        "violent_gun": f"{is_violent} AND {is_gun}",
    }
    return {flag: F.expr(f"IF({predicates[flag]}, 1, 0)") for flag in OFFENSE_FLAGS}


def classify_offenses(incidents: DataFrame, rules: OffenseRules) -> DataFrame:
    """Add the offense flags and `is_arrest`, and relabel `primary_type` for simple cannabis offenses."""
    return (
        incidents.withColumn("_lowered", lower("description"))
        .withColumns(
            {
                **build_offense_flags(rules, "_lowered"),
                "is_arrest": F.expr("IF(arrest, 1, 0)"),
            }
        )
        .withColumn(
            "primary_type",
            F.expr(
                f"IF(simple_cannabis = 1, {sql_text(rules.cannabis_label)}, primary_type)"
            ),
        )
        .drop("_lowered")
    )
