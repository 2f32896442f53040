WITH compared AS (
    SELECT incident_id,
           CASE WHEN was.incident_id IS NULL THEN 'added' WHEN now.incident_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           concat_ws(',',
               if(was.case_number IS DISTINCT FROM now.case_number, 'case_number', NULL),
               if(was.date IS DISTINCT FROM now.date, 'date', NULL),
               if(was.block IS DISTINCT FROM now.block, 'block', NULL),
               if(was.primary_type IS DISTINCT FROM now.primary_type, 'primary_type', NULL),
               if(was.description IS DISTINCT FROM now.description, 'description', NULL),
               if(was.location_description IS DISTINCT FROM now.location_description, 'location_description', NULL),
               if(was.arrest IS DISTINCT FROM now.arrest, 'arrest', NULL),
               if(was.domestic IS DISTINCT FROM now.domestic, 'domestic', NULL),
               if(was.beat IS DISTINCT FROM now.beat, 'beat', NULL),
               if(was.district IS DISTINCT FROM now.district, 'district', NULL),
               if(was.ward IS DISTINCT FROM now.ward, 'ward', NULL),
               if(was.community_area IS DISTINCT FROM now.community_area, 'community_area', NULL),
               if(was.year IS DISTINCT FROM now.year, 'year', NULL),
               if(was.latitude IS DISTINCT FROM now.latitude, 'latitude', NULL),
               if(was.longitude IS DISTINCT FROM now.longitude, 'longitude', NULL)
           ) AS differing,
           year(was.date)::INTEGER AS old_year, year(now.date)::INTEGER AS new_year
    FROM incidents was FULL JOIN {{upsert_incident_updates}} now USING (incident_id)
)
SELECT incident_id, change_kind, if(change_kind = 'changed', differing, NULL) AS changed_columns, old_year, new_year
FROM compared
WHERE change_kind != 'changed' OR differing != ''
