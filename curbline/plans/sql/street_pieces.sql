SELECT *, sqrt((x1 - x0) ^ 2 + (y1 - y0) ^ 2) AS length_m
FROM (
    SELECT street_id, line_no, vertex_no, lag(x) OVER line AS x0, lag(y) OVER line AS y0, x AS x1, y AS y1
    FROM {{street_vertices}}
    WINDOW line AS (PARTITION BY street_id, line_no ORDER BY vertex_no)
)
WHERE vertex_no > 0
