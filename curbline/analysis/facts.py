"""Build the fact table: classified incidents with their nearest streets, community and arrest flags."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from curbline.analysis.locations import (
    SITE_KEY,
    PersistedStreetIndex,
    StreetIndex,
    filter_incidents_by_year,
    break_match_ties,
    aggregate_incident_sites,
)
from curbline.functions.calendar import year_month
from curbline.functions.offenses import OFFENSE_FLAGS, classify_offenses
from curbline.functions.projection import with_projected_point
from curbline.functions.text import parse_integer
from curbline.operators.joins import (
    KeyedResults,
    broadcast_if_small,
    variable_bytes_sql,
)
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    ID,
    INT,
    STREET_PROPERTIES,
    TEXT,
    TIME,
    build_schema,
)
from curbline.sources.tuning import SPLIT_SKEWED_JOINS_KEY, unless_set

# Maps each arrest flag to the offense flag that is multiplied by `is_arrest` to derive it.
ARREST_FLAGS = {
    "gun_arrests": "is_gun",
    "gun_poss_arrests": "gun_possession",
    "robbery_arrests": "is_robbery",
    "violent_arrests": "is_violent",
    "homicide_arrests": "is_homicide",
    "agg_assault_arrests": "is_agg_assault",
    "theft_arrests": "is_theft",
}
FACT_KEY = ("incident_id", "street_id", "area_id")
FACT_SCHEMA = build_schema(
    **dict.fromkeys(FACT_KEY, ID),
    case_number=TEXT,
    date=TIME,
    year=INT,
    year_month=TEXT,
    primary_type=TEXT,
    **dict.fromkeys(("arrest", "domestic"), BOOLEAN),
    **dict.fromkeys(("beat", "district", "ward", "community_area"), INT),
    **dict.fromkeys(("community", *STREET_PROPERTIES), TEXT),
    **dict.fromkeys(("x", "y", "distance_m"), DOUBLE),
    **dict.fromkeys((*OFFENSE_FLAGS, "is_arrest", *ARREST_FLAGS), INT),
)
# Incident columns required to build fact rows.
FACT_INPUT_COLUMNS = (
    *(
        "incident_id",
        "case_number",
        "date",
        "primary_type",
        "description",
        "arrest",
        "domestic",
    ),
    *("beat", "district", "ward", "community_area", *SITE_KEY),
)
_MATCH_COLUMNS = ("street_id", *STREET_PROPERTIES, "distance_m", "area_id", "community")


def select_named_areas(communities: DataFrame) -> DataFrame:
    """Return the community areas with a non-null name, with the area number parsed as `community_area`."""
    return communities.where("community IS NOT NULL").select(
        "area_id", parse_integer("area_num_1").alias("community_area"), "community"
    )


class FactBuilder:
    """Builds fact rows from incidents against one version of the street map, which is indexed once and reused.

    If `map_path` is set, a `PersistedStreetIndex` at that path is used, which suits many small batches.
    """

    def __init__(
        self,
        streets: DataFrame,
        communities: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        map_path: str | None = None,
    ) -> None:
        self.settings = settings
        self._streets = streets
        self._communities = communities
        self._map_path = map_path

    def with_map_at(self, path: str) -> FactBuilder:
        return FactBuilder(self._streets, self._communities, self.settings, path)

    @cached_property
    def _street_map(self) -> StreetIndex | PersistedStreetIndex:
        if self._map_path:
            return PersistedStreetIndex(
                self._map_path, self._streets, self.settings, STREET_PROPERTIES
            )
        return StreetIndex(self._streets, self.settings, STREET_PROPERTIES)

    @cached_property
    def _areas(self) -> DataFrame:
        """Return the named areas, broadcast if their measured size is small enough.

        The geometry in the source files inflates Spark's size estimate, which prevents an automatic broadcast.
        """
        areas = select_named_areas(self._communities)
        return broadcast_if_small(
            areas, *areas.selectExpr("count(*)", variable_bytes_sql(areas)).first()
        )

    def match_places(
        self,
        incidents: DataFrame,
        aggregates: Sequence[Column] = (),
        carried: Sequence[str] = _MATCH_COLUMNS,
    ) -> KeyedResults:
        """Match each place, a distinct (site, reported area number) pair, to its nearest streets and its areas.

        Resolving both per place means the incidents themselves need only one join.
        `aggregates` are computed over each place's incidents and added as columns. `carried` excludes `x` and `y` by
        default, because reprojecting them per fact row is cheaper than storing and shuffling them with the place.
        """
        places = aggregate_incident_sites(
            incidents, self.settings, also_by=["community_area"], aggregates=aggregates
        )
        with unless_set(incidents.sparkSession, {SPLIT_SKEWED_JOINS_KEY: "true"}):
            matches = self._street_map.nearest(places)
            if self.settings.ties == "first":
                matches = break_match_ties(matches, places.columns)
            matches_with_areas = matches.join(self._areas, "community_area").selectExpr(
                *places.drop("x", "y").columns, *carried
            )
            return KeyedResults(
                matches_with_areas, [*SITE_KEY, "community_area"], partial=True
            )

    def build(
        self,
        incidents: DataFrame,
        keep: Sequence[str] = (),
        places: KeyedResults | None = None,
        columns: Sequence[str] = tuple(FACT_SCHEMA.names),
    ) -> DataFrame:
        """Return one row per located incident, nearest street and named area matching the reported area number.

        `keep` lists extra incident columns to pass through. `places` reuses a `match_places` result that covers
        these incidents. Selecting fewer `columns` returns the same rows but materializes less intermediate data.
        """
        classified = classify_offenses(
            filter_incidents_by_year(incidents, self.settings), self.settings.rules
        )
        match_columns = [
            name for name in (*_MATCH_COLUMNS, "x", "y") if name in columns
        ]
        places = places or self.match_places(incidents, carried=match_columns)
        matched = places.join_to(classified, "incident_id")
        if {"x", "y"}.intersection(columns).difference(places.columns):
            matched = with_projected_point(matched, self.settings.zone)
        arrest_columns = {
            name: expr(f"is_arrest * {flag}") for name, flag in ARREST_FLAGS.items()
        }
        return matched.withColumns(
            {"year_month": year_month("date"), **arrest_columns}
        ).selectExpr(*columns, *keep)


def filter_segment_facts(facts: DataFrame) -> DataFrame:
    """Filter to fact rows whose street has a segment id. Only these rows count towards published metrics."""
    return facts.where("trans_id IS NOT NULL")
