WITH guns AS (
    SELECT incident_id, x, y FROM {{classified_points}} WHERE is_gun = 1
), neighbours AS MATERIALIZED (
    SELECT p.incident_id AS a, q.incident_id AS b
    FROM guns p, guns q
    WHERE sqrt((p.x - q.x) ^ 2 + (p.y - q.y) ^ 2) <= 50
), nodes AS MATERIALIZED (
    SELECT a AS node FROM neighbours GROUP BY a HAVING count(*) >= 10
), links AS MATERIALIZED (
    SELECT a, b FROM neighbours WHERE a IN (FROM nodes) AND b IN (FROM nodes)
)
SELECT a AS incident_id,
       CASE WHEN bool_or(node = a) THEN 'core' WHEN count(node) > 0 THEN 'border' ELSE 'noise' END AS point_role,
       min(component) AS cluster_id
FROM neighbours LEFT JOIN {{linked_components}} ON node = b
GROUP BY a
