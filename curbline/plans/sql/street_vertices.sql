-- The vertices of the usable streets, in degrees and in metres.
WITH documents AS (
    SELECT street_id, CASE WHEN json_valid(geometry) THEN geometry END::JSON AS document FROM streets
), parsed AS (
    SELECT street_id,
           CASE document ->> 'type'
               WHEN 'LineString' THEN [try_cast(document -> 'coordinates' AS DOUBLE[][])]
               WHEN 'MultiLineString' THEN try_cast(document -> 'coordinates' AS DOUBLE[][][])
           END AS lines
    FROM documents
), numbered_lines AS (
    SELECT street_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
    FROM parsed
    WHERE list_min(list_transform(lines, lambda line: coalesce(len(line), 0))) >= 2
), positions AS (
    SELECT street_id, line_no, vertex_no, vertex[1] AS longitude, vertex[2] AS latitude
    FROM (SELECT *, generate_subscripts(line, 1) - 1 AS vertex_no, unnest(line) AS vertex FROM numbered_lines)
)
SELECT * FROM {{positions_in_metres}} QUALIFY bool_and(x IS NOT NULL) OVER (PARTITION BY street_id)
