WITH months AS (
    SELECT community, year_month, sum(gun_arrests) AS gun, sum(violent_arrests) AS violent
    FROM {{segment_facts}}
    GROUP BY ALL
)
SELECT community, count(*) AS months_present, count(*) FILTER (gun > violent) AS months_outpaced,
       min(year_month) FILTER (gun > violent) AS first_outpaced,
       first(year_month ORDER BY gun / violent DESC, year_month) FILTER (violent > 0) AS peak_month,
       max(gun / violent) FILTER (violent > 0) AS peak_ratio
FROM months
GROUP BY community
