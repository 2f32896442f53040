WITH facts AS {{segment_facts}}, rates AS (
    SELECT district, year, year_month,
           round_even(sum(violent_arrests) / nullif(sum(is_violent), 0) * 100 * 100, 0) / 100 AS rate
    FROM facts
    WHERE district IS NOT NULL
    GROUP BY GROUPING SETS ((district, year, year_month), (district, year))
), figures AS (
    SELECT district, latest_year,
           max(year_month) FILTER (year = latest_year) AS end_month,
           max(rate) FILTER (year_month = '2014-01') AS month_start_rate,
           last(rate ORDER BY year_month NULLS FIRST) FILTER (year = latest_year) AS month_end_rate,
           max(rate) FILTER (year_month IS NULL AND year = 2014) AS year_start_rate,
           max(rate) FILTER (year_month IS NULL AND year = latest_year) AS year_end_rate
    FROM rates, (SELECT (SELECT DISTINCT year FROM facts ORDER BY year DESC LIMIT 1 OFFSET 1) AS latest_year)
    GROUP BY ALL
)
SELECT district, latest_year, end_month,
       month_start_rate, month_end_rate, round_even((month_start_rate - month_end_rate) * 10, 0) / 10 AS month_drop,
       year_start_rate, year_end_rate, round_even((year_start_rate - year_end_rate) * 10, 0) / 10 AS year_drop
FROM figures
