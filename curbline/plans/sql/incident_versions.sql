WITH versions AS (
    SELECT *, false AS withdrawn FROM incidents UNION ALL BY NAME SELECT DISTINCT * FROM incident_updates
)
SELECT *, row_number() OVER history::INTEGER AS version_no, lead(updated_on) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY incident_id ORDER BY updated_on, update_id NULLS FIRST)
