"""Match incidents to streets by block address when coordinates are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from curbline.analysis.locations import filter_incidents_by_year, is_valid_location
from curbline.functions.projection import with_projected_point
from curbline.functions.text import normalize_text
from curbline.operators.joins import count_by_key, join_keyed_results
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize

_ADDRESS_PARTS = ("logiclf", "pre_dir", "street_nam", "street_typ")


def _address_join_key(address_sql: str) -> Column:
    """The join key of an address such as "012XX N MAIN ST". It stays text, so no house number is too long for it."""
    return expr(f"trim(LEADING '0' FROM {address_sql})")


def match_streets_by_block(
    incidents: DataFrame, streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match incidents in the year range that have no valid location to the streets on their hundred block.

    Returns the number of `candidates` and the candidate with the lowest `street_id`. Geometry is not used.
    """
    hundred_block_sql = "concat(left(logiclf, length(logiclf) - 2), 'XX ', pre_dir, ' ', street_nam, ' ', street_typ)"
    blocks = (
        streets.withColumns({name: normalize_text(name) for name in _ADDRESS_PARTS})
        .where(col("logiclf").rlike(r"\A[0-9]+\z"))
        .groupBy(_address_join_key(hundred_block_sql).alias("address"))
        .agg(
            expr("int(count(*)) AS candidates"),
            F.min("street_id").alias("street_id"),
            min_by("trans_id", "street_id").alias("trans_id"),
        )
    )
    unlocated = materialize(
        with_projected_point(
            filter_incidents_by_year(incidents, settings), settings.zone
        )
        .where(~is_valid_location(settings))
        .withColumn("block", normalize_text("block"))
        .select(
            "incident_id",
            _address_join_key("IF(block RLIKE '^[0-9]+XX ', block, '')").alias(
                "address"
            ),
        )
    )
    address_matches = (
        count_by_key(unlocated, ["address"])
        .join(blocks, "address", "left")
        .fillna(0, ["candidates"])
    )
    return join_keyed_results(
        unlocated, address_matches, ["address"], "incident_id"
    ).drop("address")
