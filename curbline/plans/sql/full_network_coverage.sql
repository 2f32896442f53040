WITH points AS (
    SELECT trans_id, longitude, latitude FROM {{street_vertices}} JOIN streets USING (street_id)
), shapes AS (
    SELECT area_id AS shape_id, community, geometry FROM communities WHERE community IS NOT NULL
), members AS (
    SELECT DISTINCT community, trans_id
    FROM shapes LEFT JOIN {{covered_points}} USING (shape_id) LEFT JOIN points USING (longitude, latitude)
)
SELECT m.community, count(trans_id) AS network_segments, count(violent_count) AS active_segments,
       count(*) FILTER (violent_count > 0) AS violent_segments,
       count(*) FILTER (gun_poss_count > 0) AS gun_poss_segments,
       100 * violent_segments / nullif(network_segments, 0) AS pct_violent,
       100 * gun_poss_segments / nullif(network_segments, 0) AS pct_gun_poss
FROM members m LEFT JOIN {{segment_summary}} USING (trans_id)
GROUP BY m.community
