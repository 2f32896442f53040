WITH nodes AS (SELECT DISTINCT street_id AS node FROM {{street_vertices}}), links AS MATERIALIZED {{touching_streets}}
SELECT node AS street_id, (SELECT count(*) FROM links WHERE a = node)::INTEGER AS touching_streets,
       component AS component_id, count(*) OVER (PARTITION BY component) AS component_size
FROM {{linked_components}}
