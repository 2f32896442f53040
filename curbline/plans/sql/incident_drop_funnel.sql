WITH facts AS {{enrich_incidents}}
SELECT coalesce(year(date), 0)::INTEGER AS year,
       CASE WHEN date IS NULL THEN 'no_date'
            WHEN year(date) NOT BETWEEN 2014 AND 2026 THEN 'out_of_range'
            WHEN x IS NULL THEN 'no_point'
            WHEN incident_id NOT IN (SELECT incident_id FROM {{located_incidents}}) THEN 'failed_geocode'
            WHEN incident_id NOT IN (SELECT incident_id FROM {{nearest_street}}) THEN 'no_street'
            WHEN incident_id NOT IN (SELECT incident_id FROM facts) THEN 'no_community'
            WHEN incident_id NOT IN (SELECT incident_id FROM facts WHERE trans_id IS NOT NULL) THEN 'no_segment_id'
            ELSE 'counted' END AS outcome,
       count(*) AS incident_count, sum(is_violent)::BIGINT AS violent_count,
       sum(gun_possession)::BIGINT AS gun_poss_count
FROM incidents JOIN {{project_points}} USING (incident_id) JOIN {{offense_features}} USING (incident_id)
GROUP BY 1, 2
