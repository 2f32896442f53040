SELECT upper(trim(case_number, ' ')) AS case_number, count(*) AS record_count,
       count(DISTINCT (date, primary_type, description, longitude, latitude)) AS variant_count,
       record_count - variant_count AS double_entries,
       min(incident_id) AS first_incident_id, min(date) AS first_date, max(date) AS last_date
FROM incidents
WHERE trim(case_number, ' ') != ''
GROUP BY 1
HAVING count(*) >= 2
