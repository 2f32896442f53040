SELECT incident_id, street_id, trans_id, distance_m
FROM {{located_incidents}}
JOIN (SELECT x, y, street_id, min(distance_m) AS distance_m FROM {{nearest_pieces}} GROUP BY ALL) USING (x, y)
JOIN streets USING (street_id)
