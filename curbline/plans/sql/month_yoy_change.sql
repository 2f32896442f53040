WITH totals AS (
    SELECT 'city' AS series, year, year_month[6:]::INTEGER AS month, sum(COLUMNS('^total_'))::BIGINT
    FROM {{published_terms}}
    GROUP BY ALL
)
SELECT month, strftime(make_date(year, month, 1), '%b') AS month_name, * EXCLUDE (series, month)
FROM {{totals_year_over_year}}
