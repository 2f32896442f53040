SELECT min(incident_id) AS first_incident_id, longitude, latitude, count(*) AS incident_count,
       count(DISTINCT nullif(upper(trim(block, ' ')), '')) AS block_count, count(DISTINCT beat) AS beat_count,
       bool_and(x IS NULL OR abs(x - 80803.16843219422::DOUBLE) <= 0.001) AS already_dropped
FROM incidents JOIN {{project_points}} USING (incident_id)
WHERE NOT isnan(longitude) AND NOT isnan(latitude)
GROUP BY longitude, latitude
HAVING block_count >= 5
