WITH timed AS (
    SELECT *, isodow(date) AS day_of_week, hour(date) AS hour_of_day
    FROM {{classified_incidents}}
    WHERE district IS NOT NULL
), hours AS (
    SELECT district, day_of_week::INTEGER AS day_of_week, hour_of_day::INTEGER AS hour_of_day,
           count(*) FILTER (is_violent = 1) AS violent_count,
           count(*) FILTER (gun_possession = 1 AND arrest) AS gun_poss_arrests
    FROM (SELECT DISTINCT district FROM timed)
    CROSS JOIN range(1, 8) AS days(day_of_week)
    CROSS JOIN range(24) AS clock(hour_of_day)
    LEFT JOIN timed USING (district, day_of_week, hour_of_day)
    GROUP BY ALL
)
SELECT *, violent_count / nullif(sum(violent_count) OVER (PARTITION BY district), 0) AS violent_share,
       gun_poss_arrests / nullif(sum(gun_poss_arrests) OVER (PARTITION BY district), 0) AS arrest_share
FROM hours
