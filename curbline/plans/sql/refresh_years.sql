WITH updated AS {{upsert_incident_updates}}
SELECT incident_id, street_id, area_id, case_number, date, year, primary_type, trans_id, community,
       is_violent, is_gun, gun_possession, is_arrest
FROM (WITH incidents AS (FROM updated) FROM {{enrich_incidents}})
