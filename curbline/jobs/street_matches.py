"""Stored nearest-street matches, updated incrementally as the street layer changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbline.analysis.locations import (
    SITE_KEY,
    StreetIndex,
    filter_incidents_by_year,
    aggregate_incident_sites,
)
from curbline.functions.planar import SEARCH_TOLERANCE_M
from curbline.operators.joins import join_keyed_results
from curbline.operators.versions import compute_changelog
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.schemas import STREETS
from curbline.sources.scratch import materialize
from curbline.sources.versioned_table import VersionedTable

_SITE_COLUMNS = [*SITE_KEY, "x", "y", "copies"]
_MATCH_KEY = [*SITE_KEY, "street_id"]

# Partition matches into 50 km tiles, so that local street edits patch only nearby partitions.
_TILE_ID_SQL = "int(1000 * floor(y / 50000) + floor(x / 50000))"


class StreetMatchStore:
    """A street layer together with the nearest streets of every incident site.

    Matches are stored per site, since all incidents at one site share them.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self._settings = settings
        self._layer = VersionedTable(
            spark, f"{path}/streets", key=["street_id"], partition="0"
        )
        self._matches = VersionedTable(
            spark, f"{path}/matches", key=_MATCH_KEY, partition=_TILE_ID_SQL
        )

    def start_from(self, incidents: DataFrame, streets: DataFrame) -> None:
        """Store the initial street layer and the matches of all sites. Do nothing if already initialized."""
        if not self._layer.exists():
            sites = aggregate_incident_sites(incidents, self._settings)
            self._matches.overwrite(StreetIndex(streets, self._settings).nearest(sites))
            self._layer.overwrite(
                streets.selectExpr(
                    "CAST(NULL AS BIGINT) AS edit_id", "false AS withdrawn", "*"
                )
            )

    def streets(self) -> DataFrame:
        return self._layer.read().where("NOT withdrawn").select(STREETS.names)

    def of_incidents(self, incidents: DataFrame) -> DataFrame:
        """Return the stored matches for the incidents that the store was initialized with."""
        return self._per_incident(incidents, self._matches.read().drop("x", "y"))

    def apply_edits(self, edits: DataFrame, incidents: DataFrame) -> DataFrame:
        """Merge the edits, keeping the highest `edit_id` per street, and return the incident matches that changed.

        The matches are committed before the layer. If a run is interrupted in between, the edits still appear
        unapplied, and a rerun completes the merge.
        """
        applied_edits = self._layer.read().select("street_id", "edit_id")
        stored_matches = self._matches.read()
        changes = materialize(
            compute_changelog(applied_edits, edits, "street_id", ["edit_id"])
        )
        upserted_streets = changes.where("weight = 1 AND NOT withdrawn").select(
            STREETS.names
        )
        new_layer = (
            self.streets()
            .join(changes, "street_id", "left_anti")
            .unionByName(upserted_streets)
        )

        # A layer with no usable streets produces no matches, so the sites must then be recomputed from the incidents.
        if stored_matches.isEmpty():
            sites = materialize(aggregate_incident_sites(incidents, self._settings))
        else:
            sites = materialize(
                self._sites_at_stake(stored_matches, changes, upserted_streets)
            )
        old_matches = materialize(
            stored_matches.join(sites, list(SITE_KEY), "left_semi")
        )
        new_matches = materialize(StreetIndex(new_layer, self._settings).nearest(sites))
        self._matches.merge(
            new_matches.withColumn("weight", lit(1)).unionByName(
                old_matches.withColumn("weight", lit(-1))
            )
        )
        self._layer.merge(changes)
        return self._per_incident(incidents, _diff_matches(old_matches, new_matches))

    def _sites_at_stake(
        self, stored_matches: DataFrame, changes: DataFrame, upserted_streets: DataFrame
    ) -> DataFrame:
        """Return the sites to rematch: matched to an edited street, near an upserted one, or (rarely) far from any."""
        index = StreetIndex(upserted_streets, self._settings).index
        on_edited = stored_matches.join(changes, "street_id", "left_semi")
        near_upserted = index.within(
            stored_matches.select(_SITE_COLUMNS), index.reach_m + SEARCH_TOLERANCE_M
        )
        out_of_range = stored_matches.where(col("distance_m") > index.reach_m)
        return (
            on_edited.select(_SITE_COLUMNS)
            .union(near_upserted.select(_SITE_COLUMNS))
            .union(out_of_range.select(_SITE_COLUMNS))
            .distinct()
        )

    def _per_incident(self, incidents: DataFrame, site_results: DataFrame) -> DataFrame:
        incident_sites = filter_incidents_by_year(incidents, self._settings).select(
            "incident_id", *SITE_KEY
        )
        return join_keyed_results(
            incident_sites, site_results, SITE_KEY, "incident_id", partial=True
        ).drop(*SITE_KEY)


def _diff_matches(old_matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    join_key = [*_MATCH_KEY, "copies"]
    return (
        old_matches.selectExpr(*join_key, "struct(trans_id) AS old")
        .join(
            new_matches.selectExpr(*join_key, "struct(trans_id) AS new"),
            join_key,
            "full",
        )
        .where("NOT old <=> new")
        .selectExpr(
            *join_key,
            "CASE WHEN new IS NULL THEN 'lost' WHEN old IS NULL THEN 'gained' ELSE 'renumbered' END AS change_kind",
            "old.trans_id AS old_trans_id",
            "new.trans_id AS new_trans_id",
        )
    )
