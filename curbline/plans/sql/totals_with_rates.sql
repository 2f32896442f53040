-- The relation `totals` with its two arrest rates in percent.
SELECT *,
       CASE WHEN total_violent_count > 0
            THEN round_even(total_violent_arrests / total_violent_count * 100 * 100, 0) / 100
            WHEN total_violent_arrests > 0 THEN 'Infinity'::DOUBLE END AS vi_ar,
       CASE WHEN total_gun_poss_count > 0
            THEN round_even(total_gun_poss_arrests / total_gun_poss_count * 100 * 100, 0) / 100
            WHEN total_gun_poss_arrests > 0 THEN 'Infinity'::DOUBLE END AS gp_ar
FROM totals
