WITH chosen AS (
    SELECT x, y, street_id, trans_id, snap_x, snap_y,
           count(DISTINCT street_id) OVER (PARTITION BY x, y)::INTEGER AS tied_streets
    FROM {{nearest_pieces}} JOIN streets USING (street_id)
    QUALIFY row_number() OVER (
        PARTITION BY x, y ORDER BY trans_id NULLS LAST, street_id, distance_m, line_no, vertex_no
    ) = 1
)
SELECT incident_id, street_id, trans_id, tied_streets, snap_x, snap_y
FROM {{located_incidents}} JOIN chosen USING (x, y)
