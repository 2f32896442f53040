WITH points AS {{classified_points}}, shapes AS (SELECT area_id AS shape_id, geometry FROM communities),
inside AS MATERIALIZED {{covered_points}},
covers AS (
    SELECT incident_id, p.community_area AS reported, area_id, community,
           coalesce(a.community_area = p.community_area, false) AS agrees
    FROM points p
    LEFT JOIN inside USING (longitude, latitude)
    LEFT JOIN {{numbered_areas}} a ON area_id = shape_id
)
SELECT incident_id, count(area_id) OVER (PARTITION BY incident_id)::INTEGER AS covering_areas, area_id, community,
       CASE WHEN area_id IS NULL THEN 'outside' WHEN reported IS NULL THEN 'unreported'
            WHEN agrees THEN 'agrees' ELSE 'differs' END AS verdict
FROM covers
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY agrees DESC, area_id) = 1
