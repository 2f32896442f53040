"""Incident location filtering and nearest-street matching.

Addresses are geocoded to shared points, so a busy block has many incidents at only a few *sites*
(distinct coordinates). Geometry is computed once per site and then joined back to the incidents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, min_by, struct, year

from curbline.analysis.streets import parse_street_network
from curbline.functions.literals import sql_double
from curbline.functions.projection import with_projected_point
from curbline.operators.joins import count_by_key, join_keyed_results
from curbline.operators.nearest import LineIndex
from curbline.operators.nearest_tiles import TiledLineIndex
from curbline.settings import DEFAULT_SETTINGS, Settings

SITE_KEY = ("longitude", "latitude")
FAILED_GEOCODE_TOLERANCE_M = 0.001


def is_valid_location(settings: Settings) -> Column:
    """Return whether `x` is non-null and is not a placeholder for a failed geocode. The result is never null."""
    tolerance = sql_double(FAILED_GEOCODE_TOLERANCE_M)
    conditions = [
        f"abs(x - {sql_double(easting)}) > {tolerance}"
        for easting in settings.failed_geocodes
    ]
    return expr(" AND ".join(["x IS NOT NULL", *conditions]))


def locate(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Project `longitude` and `latitude` to `x` and `y` in metres, and drop rows without a valid location."""
    return with_projected_point(df, settings.zone).where(is_valid_location(settings))


def filter_incidents_by_year(
    incidents: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter incidents to the configured year range, overwriting the source `year` with the year of `date`."""
    return incidents.where(settings.years.holds("date")).withColumn(
        "year", year("date")
    )


def located_incidents(
    incidents: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the incidents in the year range that have a valid location, with `x` and `y` added."""
    return locate(filter_incidents_by_year(incidents, settings), settings)


def aggregate_incident_sites(
    incidents: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    also_by: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return the distinct sites of `located_incidents`, with `x`, `y` and the incident count as `copies`."""
    return locate(
        count_by_key(
            filter_incidents_by_year(incidents, settings),
            [*SITE_KEY, *also_by],
            *aggregates,
        ),
        settings,
    )


def _geometry_hash() -> Column:
    """Return a 128-bit hash of the geometry text, so duplicate geometries get the same `shape_id` without a shuffle."""
    return expr("coalesce(unhex(left(sha2(geometry, 256), 32)), X'') AS shape_id")


class StreetIndex:
    """A spatial index over one version of the street layer, for nearest-street searches.

    Identical geometries are deduplicated before indexing, so duplicates add matches but no search cost.

    Attributes:
        index: The line index of distinct geometries.
        streets: `shape_id`, `street_id` and the given `properties` of every street.
    """

    def __init__(
        self,
        streets: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        properties: Sequence[str] = ("trans_id",),
    ) -> None:
        shapes = (
            streets.select("geometry").distinct().select("geometry", _geometry_hash())
        )
        self.index = LineIndex(parse_street_network(shapes, settings))
        self.streets = streets.select(_geometry_hash(), "street_id", *properties)

    def nearest(self, sites: DataFrame, snap: bool = False) -> DataFrame:
        """Run `LineIndex.nearest` and join each matched shape to its streets."""
        return (
            self.index.nearest(sites, snap)
            .join(self.streets, "shape_id")
            .drop("shape_id")
        )


class PersistedStreetIndex:
    """A `StreetIndex` persisted by tile at `path`, so a lookup of a few sites reads only the nearby tiles.

    `streets` is read only if no index exists at `path`, so a new version of the street layer needs a new path.
    """

    def __init__(
        self,
        path: str,
        streets: DataFrame,
        settings: Settings,
        properties: Sequence[str],
    ) -> None:
        if not TiledLineIndex.is_stored(streets.sparkSession, path):
            full_index = StreetIndex(streets, settings, properties)
            TiledLineIndex.store(full_index.index, full_index.streets, path)
        self._index = TiledLineIndex(streets.sparkSession, path)

    def nearest(self, sites: DataFrame, snap: bool = False) -> DataFrame:
        return self._index.nearest_owners(sites, snap)


def break_match_ties(matches: DataFrame, point_columns: Sequence[str]) -> DataFrame:
    """Keep one match per point: the lowest `trans_id` as a string (nulls last), then the lowest `street_id`.

    `tied_streets` holds the number of tied matches.
    """
    match = struct(*(name for name in matches.columns if name not in point_columns))
    return (
        matches.groupBy(*point_columns)
        .agg(
            min_by(match, expr("struct(trans_id IS NULL, trans_id, street_id)")).alias(
                "chosen"
            ),
            expr("int(count(*)) AS tied_streets"),
        )
        .select(*point_columns, "chosen.*", "tied_streets")
    )


def find_nearest_streets(
    incidents: DataFrame, streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each geocoded incident to its nearest streets, ties included, adding `street_id`, `trans_id` and `distance_m`."""
    matches = (
        StreetIndex(streets, settings)
        .nearest(aggregate_incident_sites(incidents, settings))
        .drop("x", "y")
    )
    return join_keyed_results(
        filter_incidents_by_year(incidents, settings),
        matches,
        SITE_KEY,
        "incident_id",
        partial=True,
    )


def snap_to_streets(
    incidents: DataFrame, streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Snap each geocoded incident to the closest point on exactly one nearest street, to avoid double counting."""
    matches = StreetIndex(streets, settings).nearest(
        aggregate_incident_sites(incidents, settings), snap=True
    )
    best_matches = break_match_ties(
        matches.drop("x", "y", "distance_m"), [*SITE_KEY, "copies"]
    )
    return join_keyed_results(
        filter_incidents_by_year(incidents, settings),
        best_matches,
        SITE_KEY,
        "incident_id",
        partial=True,
    ).select("incident_id", "street_id", "trans_id", "tied_streets", "snap_x", "snap_y")
