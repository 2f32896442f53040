WITH delays AS (
    SELECT year_month, greatest(date_diff('month', date, updated_on), 0)::INTEGER AS delay_months,
           count(*) AS incident_count, sum(is_violent)::BIGINT AS violent_count
    FROM {{classified_incidents}}
    GROUP BY ALL
)
SELECT *, sum(incident_count) OVER (PARTITION BY year_month ORDER BY delay_months)::BIGINT AS known_count,
       known_count / sum(incident_count) OVER (PARTITION BY year_month) AS known_share
FROM delays
