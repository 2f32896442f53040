WITH updated AS {{upsert_incident_updates}}
SELECT * FROM (WITH incidents AS (FROM updated) FROM {{monthly_street_counts}})
