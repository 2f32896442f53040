WITH months AS {{monthly_total}}, years AS {{yearly_total}}, figures AS (
    SELECT latest_year, total_gun_poss_arrests AS gp_arrests, total_violent_arrests AS vi_arrests,
           (SELECT vi_ar FROM months WHERE year_month = '2014-01') AS month_start_rate,
           (SELECT last(vi_ar ORDER BY year_month) FROM months WHERE year = latest_year) AS month_end_rate,
           (SELECT vi_ar FROM years WHERE year = 2014) AS year_start_rate,
           vi_ar AS year_end_rate
    FROM (SELECT (SELECT year FROM years ORDER BY year DESC LIMIT 1 OFFSET 1) AS latest_year)
    LEFT JOIN years ON year = latest_year
)
SELECT latest_year, gp_arrests, vi_arrests, gp_arrests - vi_arrests AS arrest_gap,
       printf('%.1f', gp_arrests / nullif(vi_arrests, 0))::DOUBLE AS arrest_ratio,
       month_start_rate, month_end_rate, round_even((month_start_rate - month_end_rate) * 10, 0) / 10 AS month_drop,
       year_start_rate, year_end_rate, round_even((year_start_rate - year_end_rate) * 10, 0) / 10 AS year_drop
FROM figures
