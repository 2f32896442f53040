WITH points AS {{classified_points}}, shapes AS (SELECT beat_id AS shape_id, beat_num, geometry FROM {{beat_features}})
SELECT shape_id AS beat_id, beat_num, count(incident_id) AS incident_count,
       count(*) FILTER (is_violent = 1) AS violent_count,
       count(*) FILTER (is_violent = 1 AND arrest) AS violent_arrests,
       count(*) FILTER (beat != try_cast(beat_num AS DOUBLE)) AS reported_elsewhere,
       violent_arrests / nullif(violent_count, 0) AS vi_ar
FROM shapes LEFT JOIN {{covered_points}} USING (shape_id) LEFT JOIN points USING (longitude, latitude)
GROUP BY shape_id, beat_num
