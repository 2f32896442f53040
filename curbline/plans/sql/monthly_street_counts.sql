SELECT trans_id, year_month, year,
       sum(is_violent)::BIGINT AS monthly_violent_count, sum(gun_possession)::BIGINT AS monthly_gun_poss_count,
       count(case_number) AS monthly_total_crimes, sum(violent_arrests)::BIGINT AS monthly_violent_arrests,
       sum(gun_arrests)::BIGINT AS monthly_gun_poss_arrests, sum(is_arrest)::BIGINT AS monthly_total_arrests
FROM {{segment_facts}}
GROUP BY trans_id, year_month, year
