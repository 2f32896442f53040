WITH counts AS (
    SELECT *, max(year) OVER () - 1 AS last_full_year FROM {{yearly_street_counts}}
), violent AS (
    SELECT *, lag(year) OVER (PARTITION BY trans_id ORDER BY year) IS DISTINCT FROM year - 1 AS starts
    FROM counts
    WHERE yearly_violent_count > 0 AND year <= last_full_year
), runs AS (
    SELECT *, max(year) FILTER (starts) OVER (PARTITION BY trans_id ORDER BY year) AS first_year FROM violent
)
SELECT trans_id, first_year, max(year) AS last_year, count(*)::INTEGER AS run_years,
       sum(yearly_violent_count)::BIGINT AS violent_count, sum(yearly_violent_arrests)::BIGINT AS violent_arrests,
       max(year) = max(last_full_year) AS ongoing
FROM runs
GROUP BY trans_id, first_year
HAVING count(*) >= 3
