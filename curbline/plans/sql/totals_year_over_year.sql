-- The relation `totals` (series, year, month and the four totals) against the same month a year before.
WITH rated AS {{totals_with_rates}}
SELECT now.*,
       now.total_violent_count - was.total_violent_count AS violent_count_yoy_change,
       (now.total_violent_count / nullif(was.total_violent_count, 0) - 1) * 100 AS violent_count_yoy_pct,
       now.total_gun_poss_count - was.total_gun_poss_count AS gun_poss_count_yoy_change,
       (now.total_gun_poss_count / nullif(was.total_gun_poss_count, 0) - 1) * 100 AS gun_poss_count_yoy_pct,
       if(isfinite(now.vi_ar) AND isfinite(was.vi_ar), now.vi_ar - was.vi_ar, NULL) AS vi_ar_yoy_change,
       if(isfinite(now.gp_ar) AND isfinite(was.gp_ar), now.gp_ar - was.gp_ar, NULL) AS gp_ar_yoy_change
FROM rated now LEFT JOIN rated was ON was.series = now.series AND was.month = now.month AND was.year = now.year - 1
