WITH vertices AS {{street_vertices}}
SELECT DISTINCT p.street_id AS a, q.street_id AS b
FROM vertices p JOIN vertices q USING (longitude, latitude)
WHERE a != b
