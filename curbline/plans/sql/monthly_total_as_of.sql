WITH standing AS MATERIALIZED (
    SELECT * EXCLUDE (update_id, version_no, valid_to)
    FROM {{incident_versions}}, unnest([DATE '2021-03-15', DATE '2026-07-01', DATE '2026-07-15']) AS days(as_of)
    WHERE updated_on < as_of + INTERVAL 1 DAY
    QUALIFY version_no = max(version_no) OVER (PARTITION BY as_of, incident_id) AND NOT withdrawn
)
SELECT DATE '2021-03-15' AS as_of, * EXCLUDE (ordinal)
FROM (WITH incidents AS (FROM standing WHERE as_of = '2021-03-15') FROM {{monthly_total}})
UNION ALL
SELECT DATE '2026-07-01' AS as_of, * EXCLUDE (ordinal)
FROM (WITH incidents AS (FROM standing WHERE as_of = '2026-07-01') FROM {{monthly_total}})
UNION ALL
SELECT DATE '2026-07-15' AS as_of, * EXCLUDE (ordinal)
FROM (WITH incidents AS (FROM standing WHERE as_of = '2026-07-15') FROM {{monthly_total}})
