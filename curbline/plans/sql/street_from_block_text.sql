WITH tidy_streets AS (
    SELECT street_id, trans_id,
           regexp_replace(trim(upper(COLUMNS(['pre_dir', 'logiclf', 'street_nam', 'street_typ'])), ' '), ' +', ' ', 'g')
    FROM streets
), addresses AS (
    SELECT street_id, trans_id, try_cast(logiclf AS HUGEINT) // 100 AS hundred,
           pre_dir || ' ' || street_nam || ' ' || street_typ AS rest
    FROM tidy_streets
    WHERE regexp_full_match(logiclf, '[0-9]+')
), blocks AS (
    SELECT incident_id, regexp_replace(trim(upper(block), ' '), ' +', ' ', 'g') AS tidy,
           try_cast(regexp_extract(tidy, '^([0-9]+)XX ', 1) AS HUGEINT) AS hundred,
           regexp_replace(tidy, '^[0-9]+XX ', '') AS rest
    FROM incidents ANTI JOIN {{located_incidents}} USING (incident_id)
    WHERE year(date) BETWEEN 2014 AND 2026
)
SELECT incident_id, count(street_id)::INTEGER AS candidates, min(street_id) AS street_id,
       first(trans_id ORDER BY street_id) AS trans_id
FROM blocks LEFT JOIN addresses USING (hundred, rest)
GROUP BY incident_id
