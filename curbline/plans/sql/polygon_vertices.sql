-- The vertices of the relation `shapes` (shape_id, geometry), for those shapes that are readable polygons.
WITH documents AS (
    SELECT shape_id, CASE WHEN json_valid(geometry) THEN geometry END::JSON AS document FROM shapes
), parsed AS (
    SELECT shape_id,
           CASE document ->> 'type'
               WHEN 'Polygon' THEN [try_cast(document -> 'coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(document -> 'coordinates' AS DOUBLE[][][][])
           END AS parts
    FROM documents
), polygons AS (
    SELECT shape_id, generate_subscripts(parts, 1) AS polygon_no, unnest(parts) AS polygon FROM parsed
), rings AS (
    SELECT shape_id, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring FROM polygons
)
SELECT shape_id, polygon_no, ring_no, vertex_no, vertex[1] AS longitude, vertex[2] AS latitude
FROM (SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) AS vertex_no, unnest(ring) AS vertex FROM rings)
QUALIFY bool_and(longitude IS NOT NULL AND latitude IS NOT NULL) OVER (PARTITION BY shape_id)
