-- Every distinct located point against every straight piece of street.
SELECT x, y, street_id, line_no, vertex_no,
       CASE WHEN length_m = 0 THEN 0
            ELSE greatest(0, least(1, ((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)) / ((x1 - x0) ^ 2 + (y1 - y0) ^ 2)))
       END AS along,
       x0 + along * (x1 - x0) AS snap_x,
       y0 + along * (y1 - y0) AS snap_y,
       (x - x0) - along * (x1 - x0) AS dx,
       (y - y0) - along * (y1 - y0) AS dy,
       sqrt(dx * dx + dy * dy) AS distance_m
FROM (SELECT DISTINCT x, y FROM {{located_incidents}}), {{street_pieces}}
