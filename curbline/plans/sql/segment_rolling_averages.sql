WITH yearly AS (
    SELECT trans_id AS series, year, yearly_violent_arrests AS total_vi_arrs, yearly_gun_poss_arrests AS total_gp_arrs
    FROM {{yearly_street_counts}}
)
SELECT * RENAME (series AS trans_id) FROM {{rolling_arrest_averages}}
