SELECT street_id, sum(length_m ORDER BY line_no, vertex_no) AS length_m FROM {{street_pieces}} GROUP BY street_id
