-- The pieces that tie for nearest to each distinct located point.
WITH least_distances AS MATERIALIZED (
    SELECT x, y, min(distance_m) AS least_m FROM {{piece_distances}} GROUP BY x, y
)
SELECT * FROM {{piece_distances}} JOIN least_distances USING (x, y) WHERE distance_m <= least_m + 0.000001
