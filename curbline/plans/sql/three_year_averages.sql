WITH yearly AS (
    SELECT 'city' AS series, ordinal, year,
           total_violent_arrests AS total_vi_arrs, total_gun_poss_arrests AS total_gp_arrs
    FROM {{yearly_total}}
)
SELECT * EXCLUDE (series) FROM {{rolling_arrest_averages}} WHERE ordinal >= 2
