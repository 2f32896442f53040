WITH totals AS (
    SELECT community AS series, year, year_month[6:]::INTEGER AS month, sum(COLUMNS('^total_'))::BIGINT
    FROM {{published_terms}}
    GROUP BY ALL
)
SELECT * RENAME (series AS community) FROM {{totals_year_over_year}}
