SELECT file_name, count(fate) AS record_count,
       count(*) FILTER (fate = 'bad_shape') AS bad_shape, count(*) FILTER (fate = 'missing_key') AS missing_key,
       count(*) FILTER (fate = 'bad_value') AS bad_value, count(*) FILTER (fate = 'out_of_range') AS out_of_range,
       count(*) FILTER (fate = 'loaded') AS loaded,
       count(*) FILTER (
           fate = 'loaded' AND year != try_cast(regexp_extract(file_name, '(?:^|\D)(\d{4})(?:\D|$)', 1) AS INTEGER)
       ) AS misfiled,
       loaded - count(DISTINCT incident_id) FILTER (fate = 'loaded') AS repeated_ids
FROM (SELECT DISTINCT file_name FROM incident_csv) LEFT JOIN {{checked_csv_records}} USING (file_name)
GROUP BY file_name
