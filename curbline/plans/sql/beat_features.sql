SELECT beat_id, document -> 'properties' AS properties, properties ->> 'beat_num' AS beat_num,
       document ->> 'geometry' AS geometry
FROM (SELECT beat_id, CASE WHEN json_valid(feature) THEN feature END::JSON AS document FROM beats)
