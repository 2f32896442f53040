-- Each row of the relation `points` (longitude, latitude) with each of `shapes` that covers it, by casting a ray north.
WITH edges AS (
    SELECT shape_id, polygon_no, ring_no, longitude AS x0, latitude AS y0,
           coalesce(lead(longitude) OVER ring, first(longitude) OVER ring) AS x1,
           coalesce(lead(latitude) OVER ring, first(latitude) OVER ring) AS y1
    FROM {{polygon_vertices}}
    WINDOW ring AS (PARTITION BY shape_id, polygon_no, ring_no ORDER BY vertex_no)
), turns AS (
    SELECT *, (x1 - x0) * (latitude - y0) - (y1 - y0) * (longitude - x0) AS turn
    FROM (SELECT DISTINCT longitude, latitude FROM points)
    JOIN edges ON longitude BETWEEN least(x0, x1) AND greatest(x0, x1)
), by_ring AS (
    SELECT longitude, latitude, shape_id, polygon_no, ring_no,
           count(*) FILTER (longitude < greatest(x0, x1) AND turn * (x1 - x0) < 0) % 2 = 1 AS inside,
           bool_or(turn = 0 AND latitude BETWEEN least(y0, y1) AND greatest(y0, y1)) AS on_edge
    FROM turns
    GROUP BY ALL
)
SELECT DISTINCT longitude, latitude, shape_id
FROM by_ring
GROUP BY longitude, latitude, shape_id, polygon_no
HAVING bool_or(ring_no = 1 AND (inside OR on_edge)) AND NOT bool_or(ring_no > 1 AND inside AND NOT on_edge)
