WITH RECURSIVE links AS MATERIALIZED {{touching_streets}},
routes(street_id, hops, source_street_id) USING KEY (street_id) AS (
    SELECT DISTINCT street_id, 0, street_id
    FROM {{nearest_street}} JOIN incidents USING (incident_id)
    WHERE primary_type = 'HOMICIDE'
    UNION ALL
    SELECT b, min(hops) + 1, min(source_street_id)
    FROM routes JOIN links ON a = street_id
    WHERE b NOT IN (SELECT street_id FROM recurring.routes)
    GROUP BY b
)
SELECT street_id, trans_id, hops, source_street_id
FROM streets SEMI JOIN {{street_vertices}} USING (street_id) LEFT JOIN routes USING (street_id)
