-- Every record of `incident_csv` after its file's header, typed, with what becomes of it.
WITH split AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY record_no, record_id) AS line,
           list_transform(
               regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           ) AS fields,
           regexp_full_match(csv_text, '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),)*"([^"]|"")*') AS unclosed
    FROM incident_csv
), texts AS (
    SELECT file_name, r.unclosed OR len(r.fields) != len(h.fields) AS misshapen,
           r.fields[list_position(h.fields, 'incident_id')] AS incident_id,
           r.fields[list_position(h.fields, 'case_number')] AS case_number,
           r.fields[list_position(h.fields, 'date')] AS date,
           r.fields[list_position(h.fields, 'block')] AS block,
           r.fields[list_position(h.fields, 'primary_type')] AS primary_type,
           r.fields[list_position(h.fields, 'description')] AS description,
           r.fields[list_position(h.fields, 'location_description')] AS location_description,
           r.fields[list_position(h.fields, 'arrest')] AS arrest,
           r.fields[list_position(h.fields, 'domestic')] AS domestic,
           r.fields[list_position(h.fields, 'beat')] AS beat,
           r.fields[list_position(h.fields, 'district')] AS district,
           r.fields[list_position(h.fields, 'ward')] AS ward,
           r.fields[list_position(h.fields, 'community_area')] AS community_area,
           r.fields[list_position(h.fields, 'year')] AS year,
           r.fields[list_position(h.fields, 'updated_on')] AS updated_on,
           r.fields[list_position(h.fields, 'latitude')] AS latitude,
           r.fields[list_position(h.fields, 'longitude')] AS longitude
    FROM split r JOIN split h USING (file_name)
    WHERE r.line > 1 AND h.line = 1
), typed AS (
    SELECT file_name, try_cast(incident_id AS BIGINT) AS incident_id, case_number, try_cast(date AS TIMESTAMP) AS date,
           block, primary_type, description, location_description,
           lower(arrest) = 'true' AS arrest, lower(domestic) = 'true' AS domestic,
           try_cast(COLUMNS('^(beat|district|ward|community_area)$') AS INTEGER),
           year(try_cast(date AS TIMESTAMP))::INTEGER AS year, try_cast(updated_on AS TIMESTAMP) AS updated_on,
           try_cast(COLUMNS('^(latitude|longitude)$') AS DOUBLE),
           misshapen, texts.incident_id IS NULL OR texts.date IS NULL AS keyless,
           list_bool_and(flatten([
               [regexp_full_match(texts.incident_id, '[+-]?\d+') AND try_cast(texts.incident_id AS BIGINT) IS NOT NULL],
               [regexp_full_match(t, '[+-]?\d+') AND try_cast(t AS INTEGER) IS NOT NULL
                FOR t IN [texts.beat, texts.district, texts.ward, texts.community_area, texts.year] IF t IS NOT NULL],
               [regexp_full_match(t, '\d{4}-\d\d-\d\d[T ][0-9:.]+') AND try_cast(t AS TIMESTAMP) IS NOT NULL
                FOR t IN [texts.date, texts.updated_on] IF t IS NOT NULL],
               [try_cast(t AS DOUBLE) IS NOT NULL FOR t IN [texts.latitude, texts.longitude] IF t IS NOT NULL],
               [lower(t) IN ('true', 'false') FOR t IN [texts.arrest, texts.domestic] IF t IS NOT NULL]
           ])) AS parses
    FROM texts
)
SELECT * EXCLUDE (misshapen, keyless, parses),
       CASE WHEN misshapen THEN 'bad_shape' WHEN keyless THEN 'missing_key' WHEN NOT parses THEN 'bad_value'
            WHEN year BETWEEN 2014 AND 2026 THEN 'loaded' ELSE 'out_of_range' END AS fate
FROM typed
