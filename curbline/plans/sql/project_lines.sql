SELECT street_id, line_no::INTEGER AS line_no, vertex_no::INTEGER AS vertex_no, x, y FROM {{street_vertices}}
