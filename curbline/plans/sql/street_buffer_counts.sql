SELECT street_id, trans_id, count(incident_id) AS incident_count, count(*) FILTER (is_violent = 1) AS violent_count,
       count(*) FILTER (gun_possession = 1) AS gun_poss_count, count(*) FILTER (arrest) AS arrest_count
FROM streets
SEMI JOIN {{street_vertices}} USING (street_id)
LEFT JOIN (SELECT DISTINCT x, y, street_id FROM {{piece_distances}} WHERE distance_m <= 50) USING (street_id)
LEFT JOIN {{classified_points}} USING (x, y)
GROUP BY street_id, trans_id
