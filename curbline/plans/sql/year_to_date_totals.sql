WITH facts AS (
    SELECT *, strftime(max(date) OVER (), '%m-%d') AS through, (strftime(date, '%m-%d') <= through)::INTEGER AS counts
    FROM {{segment_facts}}
), totals AS (
    SELECT year, through,
           sum(counts * is_violent)::BIGINT AS total_violent_count,
           sum(counts * gun_possession)::BIGINT AS total_gun_poss_count,
           sum(counts * violent_arrests)::BIGINT AS total_violent_arrests,
           sum(counts * gun_arrests)::BIGINT AS total_gun_poss_arrests
    FROM facts
    GROUP BY year, through
)
SELECT * FROM {{totals_with_rates}}
