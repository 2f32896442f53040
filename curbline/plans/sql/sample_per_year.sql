WITH candidates AS (
    SELECT 'incidents' AS source_table, year(date) AS year, incident_id AS row_id FROM incidents
    UNION ALL SELECT 'arrests', year(arrest_date), arrest_id FROM arrests
    UNION ALL SELECT 'streets', 0, street_id FROM streets
)
SELECT source_table, year::INTEGER AS year,
       row_number() OVER (PARTITION BY source_table, year ORDER BY row_id)::INTEGER AS place, row_id
FROM candidates
WHERE source_table = 'streets' OR year BETWEEN 2014 AND 2026
QUALIFY place <= 200
