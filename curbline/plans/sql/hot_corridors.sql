WITH violent AS (
    SELECT * FROM {{enrich_incidents}} WHERE is_violent = 1
), nodes AS MATERIALIZED (
    SELECT street_id AS node FROM violent GROUP BY street_id HAVING count(DISTINCT incident_id) >= 3
), links AS MATERIALIZED (
    SELECT a, b FROM {{touching_streets}} WHERE a IN (FROM nodes) AND b IN (FROM nodes)
), corridors AS (
    SELECT node AS street_id, component AS corridor_id FROM {{linked_components}}
), extents AS (
    SELECT corridor_id, count(*) AS street_count, sum(length_m) AS length_m
    FROM corridors JOIN {{street_lengths}} USING (street_id)
    GROUP BY corridor_id
)
SELECT corridor_id, street_count, length_m, count(DISTINCT incident_id) AS violent_incidents,
       count(DISTINCT incident_id) FILTER (arrest) AS violent_arrests, count(DISTINCT community) AS community_count
FROM extents JOIN corridors USING (corridor_id) JOIN violent USING (street_id)
GROUP BY corridor_id, street_count, length_m
