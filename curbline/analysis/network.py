"""Graph analysis of the street network. Streets are adjacent if they share an exact vertex, not if they only cross."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    monotonically_increasing_id,
)

from curbline.analysis.locations import SITE_KEY, StreetIndex, aggregate_incident_sites
from curbline.analysis.streets import (
    parse_street_network,
    get_distinct_street_positions,
    select_usable_streets,
)
from curbline.functions import planar
from curbline.functions.aggregates import sum_columns
from curbline.functions.offenses import classify_offenses
from curbline.operators.graph import connected_components, hops_to_sources
from curbline.operators.joins import count_by_key, join_keyed_results, spread_join
from curbline.settings import DEFAULT_SETTINGS, Settings
from curbline.sources.scratch import materialize, materialize_with_metrics

# Maximum junction degree for the pairwise self-join. Larger junctions are *hubs* and are counted in aggregate.
MAX_PAIRED_STREETS = 16
_SORT_CELL_DEGREES = 0.001


def find_junction_members(
    streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a row per `street_id` and `junction` (a vertex shared by `degree` streets), with Z-order sort key `place`."""
    positions = materialize(
        get_distinct_street_positions(streets.select("street_id", "geometry"), settings)
    )
    junctions = (
        count_by_key(positions, SITE_KEY, F.min("street_id").alias("least_street"))
        .where("copies > 1")
        .withColumns(
            {
                "junction": monotonically_increasing_id(),
                "degree": col("copies"),
                "place": planar.z_order(*SITE_KEY, _SORT_CELL_DEGREES),
            }
        )
    )
    return join_keyed_results(positions, junctions, SITE_KEY, "street_id").drop(
        *SITE_KEY
    )


def _with_component_id(
    streets: DataFrame, junction_members: DataFrame, name: str
) -> DataFrame:
    """Add column `name` with the lowest `street_id` in each street's connected component, based on `junction_members`."""
    components = connected_components(
        junction_members.selectExpr("street_id AS a", "least_street AS b", "place")
    )
    joined = streets.join(components.toDF("street_id", name), "street_id", "left")
    return joined.withColumn(name, coalesce(name, "street_id"))


def _count_hub_neighbours(hubs: DataFrame) -> DataFrame:
    """Count the neighbours of each street at each of its `hubs` as `streets`, excluding those counted at an earlier hub.

    Hubs are ordered by descending degree. At each hub, streets with the same list of earlier hubs form one group.
    The first hub therefore has one group and the next at most two, regardless of how many streets meet there or
    which other junctions they belong to.
    """
    group_key = ["junction", "busier"]
    hub_members = hubs.selectExpr(
        "*", "posexplode(hubs) AS (rank, junction)"
    ).selectExpr("street_id", "junction", "slice(hubs, 1, rank) AS busier")
    groups = materialize(count_by_key(hub_members, group_key))
    other_groups = groups.toDF("junction", "other_busier", "others")
    neighbour_counts = (
        spread_join(
            groups.withColumnRenamed("copies", "size"),
            other_groups,
            ["junction"],
            "busier",
        )
        .groupBy(*group_key, col("size").alias("copies"))
        .agg(expr("sum(IF(arrays_overlap(busier, other_busier), 0, others)) AS met"))
    )
    # The count at a street's first hub includes the street itself, so subtract one.
    return join_keyed_results(
        hub_members, neighbour_counts, group_key, "street_id"
    ).selectExpr("street_id", "met - int(size(busier) = 0) AS streets")


def _count_adjacent_streets(junction_members: DataFrame, has_hubs: bool) -> DataFrame:
    """Count the distinct streets adjacent to each street. Isolated streets are omitted."""
    non_hub_members = junction_members.where(f"degree <= {MAX_PAIRED_STREETS}").select(
        "junction", "street_id"
    )
    pairs = non_hub_members.join(
        non_hub_members.toDF("junction", "other_id"), "junction"
    ).where("street_id != other_id")
    adjacency = pairs.selectExpr("street_id", "other_id", "1L AS streets").distinct()
    if has_hubs:
        hubs = materialize(
            junction_members.where(f"degree > {MAX_PAIRED_STREETS}")
            .groupBy("street_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(degree, junction)), false).junction AS hubs"
                )
            )
        )
        adjacency = (
            adjacency.join(hubs, "street_id", "left")
            .join(hubs.toDF("other_id", "other_hubs"), "other_id", "left")
            .where("arrays_overlap(hubs, other_hubs) IS NOT TRUE")
            .select("street_id", "streets")
            .union(_count_hub_neighbours(hubs))
        )
    return adjacency.groupBy("street_id").agg(
        expr("int(sum(streets)) AS touching_streets")
    )


def find_network_components(
    streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each usable street with its number of adjacent streets and the ID and size of its connected component."""
    junction_members, metrics = materialize_with_metrics(
        find_junction_members(streets, settings),
        hubs=f"count_if(degree > {MAX_PAIRED_STREETS})",
    )
    components = materialize(
        _with_component_id(
            select_usable_streets(streets, settings).select("street_id"),
            junction_members,
            "component_id",
        )
        .join(
            _count_adjacent_streets(junction_members, metrics["hubs"] > 0),
            "street_id",
            "left",
        )
        .fillna(0, ["touching_streets"])
    )
    component_sizes = count_by_key(components, ["component_id"]).withColumn(
        "component_size", col("copies")
    )
    return join_keyed_results(
        components, component_sizes, ["component_id"], "street_id"
    ).select("street_id", "touching_streets", "component_id", "component_size")


def find_hotspot_corridors(
    facts: DataFrame,
    streets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    min_incidents: int = 3,
) -> DataFrame:
    """Return totals per corridor, a connected group of streets with at least `min_incidents` violent incidents each."""
    violent_facts = materialize(
        facts.where("is_violent = 1").select(
            "street_id", "incident_id", "is_arrest", "community"
        )
    )
    street_counts = count_by_key(
        violent_facts, ["street_id"], count_distinct("incident_id").alias("incidents")
    )
    hotspots = materialize(
        streets.join(street_counts.where(f"incidents >= {min_incidents}"), "street_id")
    )
    lengths = parse_street_network(hotspots, settings).select(
        "street_id", "length_m", "copies"
    )
    corridors = materialize(
        _with_component_id(
            lengths, find_junction_members(hotspots, settings), "corridor_id"
        )
    )
    corridor_sizes = corridors.groupBy("corridor_id").agg(
        count("*").alias("street_count"), *sum_columns(["length_m"])
    )
    incident_totals = (
        join_keyed_results(
            violent_facts, corridors.drop("length_m"), ["street_id"], "incident_id"
        )
        .groupBy("corridor_id")
        .agg(
            count_distinct("incident_id").alias("violent_incidents"),
            expr(
                "count(DISTINCT IF(is_arrest = 1, incident_id, NULL)) AS violent_arrests"
            ),
            count_distinct("community").alias("community_count"),
        )
    )
    return corridor_sizes.join(incident_totals, "corridor_id")


def compute_hops_to_homicide(
    incidents: DataFrame, streets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the hop count from each usable street to the nearest street with a homicide; null if none is reachable."""
    sites = aggregate_incident_sites(
        classify_offenses(incidents, settings.rules).where("is_homicide = 1"), settings
    )
    street_index = StreetIndex(streets, settings)
    matched_shapes = street_index.index.nearest(sites).select("shape_id").distinct()
    sources = materialize(
        street_index.streets.join(matched_shapes, "shape_id").selectExpr(
            "street_id AS member"
        )
    )
    memberships = find_junction_members(streets, settings).selectExpr(
        "street_id AS member", "junction AS group", "place"
    )
    hop_counts = hops_to_sources(memberships, sources).toDF(
        "street_id", "hops", "source_street_id"
    )
    return select_usable_streets(streets, settings).join(
        hop_counts, "street_id", "left"
    )
