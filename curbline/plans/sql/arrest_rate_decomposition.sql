WITH facts AS MATERIALIZED (FROM {{enrich_incidents}} WHERE trans_id IS NOT NULL),
latest AS (SELECT DISTINCT year AS end_year FROM facts ORDER BY 1 DESC LIMIT 1 OFFSET 1),
counts AS (
    SELECT community, primary_type,
           count(*) FILTER (year = 2014) AS start_count,
           count(*) FILTER (year = 2014 AND violent_arrests = 1) AS start_arrests,
           count(*) FILTER (year = end_year) AS end_count,
           count(*) FILTER (year = end_year AND violent_arrests = 1) AS end_arrests
    FROM facts, latest
    WHERE is_violent = 1 AND year IN (2014, end_year)
    GROUP BY community, primary_type
), terms AS (
    SELECT *, start_count / nullif(sum(start_count) OVER (), 0) AS w0,
           end_count / nullif(sum(end_count) OVER (), 0) AS w1,
           100 * start_arrests / nullif(start_count, 0) AS r0, 100 * end_arrests / nullif(end_count, 0) AS r1
    FROM counts
)
SELECT * EXCLUDE (w0, w1, r0, r1), (w1 - w0) * (coalesce(r0, r1) + coalesce(r1, r0)) / 2 AS mix_effect,
       coalesce(r1 - r0, 0) * (w0 + w1) / 2 AS rate_effect
FROM terms
WHERE w0 + w1 IS NOT NULL
