WITH facts AS {{segment_facts}}, totals AS (
    SELECT community, latest_year,
           sum(CASE WHEN year = latest_year THEN gun_arrests WHEN year != latest_year THEN 0 END)::BIGINT
               AS gp_arrests,
           sum(CASE WHEN year = latest_year THEN violent_arrests WHEN year != latest_year THEN 0 END)::BIGINT
               AS vi_arrests
    FROM facts, (SELECT (SELECT DISTINCT year FROM facts ORDER BY year DESC LIMIT 1 OFFSET 1) AS latest_year)
    GROUP BY ALL
)
SELECT *, gp_arrests - vi_arrests AS arrest_gap,
       printf('%.1f', gp_arrests / nullif(vi_arrests, 0))::DOUBLE AS arrest_ratio
FROM totals
