-- What each fact row adds to the four published totals.
SELECT community, district, year_month, year, is_violent AS total_violent_count, gun_possession AS total_gun_poss_count,
       violent_arrests AS total_violent_arrests, gun_arrests AS total_gun_poss_arrests
FROM {{segment_facts}}
