WITH per_incident AS (
    SELECT year, incident_id, count(*) AS n, sum(is_violent) AS violent FROM {{segment_facts}} GROUP BY ALL
)
SELECT year, sum(n)::BIGINT AS fact_rows, count(*) AS incident_count, count(*) FILTER (n > 1) AS tied_incidents,
       max(n) AS max_rows, sum(violent)::BIGINT AS violent_published, count(*) FILTER (violent > 0) AS violent_once,
       100 * (violent_published - violent_once) / nullif(violent_once, 0) AS violent_inflation_pct
FROM per_incident
GROUP BY year
