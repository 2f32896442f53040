-- The relation `yearly` (series, year, total_vi_arrs, total_gp_arrs) without its last year, with ratio and means.
WITH ratios AS (
    SELECT *,
           CASE WHEN total_vi_arrs > 0 THEN round_even(total_gp_arrs / total_vi_arrs * 100, 0) / 100
                WHEN total_gp_arrs > 0 THEN 'Infinity'::DOUBLE END AS gp_to_vi_ratio
    FROM yearly
    WHERE year < (SELECT max(year) FROM yearly)
)
SELECT *,
       if(count(*) OVER recent = 3, round_even(avg(total_vi_arrs) OVER recent * 100, 0) / 100, NULL)
           AS violent_arrests_3yr_avg,
       if(count(*) OVER recent = 3, round_even(avg(total_gp_arrs) OVER recent * 100, 0) / 100, NULL)
           AS gun_arrests_3yr_avg,
       if(count_if(total_vi_arrs > 0) OVER recent = 3, round_even(avg(gp_to_vi_ratio) OVER recent * 100, 0) / 100, NULL)
           AS ratio_3yr_avg
FROM ratios
WINDOW recent AS (PARTITION BY series ORDER BY year ROWS 2 PRECEDING)
