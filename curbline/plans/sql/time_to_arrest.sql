WITH waits AS (
    SELECT incident_id, year(date)::INTEGER AS year,
           coalesce(nullif(upper(trim(primary_type, ' ')), ''), 'UNKNOWN') AS offense_type,
           min(epoch_us(arrest_date) - epoch_us(date)) // 1000000 AS wait
    FROM incidents i
    LEFT JOIN arrests a ON nullif(upper(trim(i.case_number, ' ')), '') = upper(trim(a.case_number, ' '))
                       AND arrest_date >= date
    WHERE year(date) BETWEEN 2014 AND 2026
    GROUP BY 1, 2, 3
)
SELECT year, offense_type, count(*) AS incident_count, count(wait) AS booked,
       count(*) FILTER (wait <= 30 * 86400) AS booked_30d,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM waits
GROUP BY year, offense_type
