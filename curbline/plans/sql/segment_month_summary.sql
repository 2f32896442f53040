WITH totals AS (
    SELECT trans_id, year_month, year,
           sum(is_violent)::BIGINT AS violent_count, sum(gun_possession)::BIGINT AS gun_poss_count,
           count(case_number) AS total_crimes, sum(gun_arrests)::BIGINT AS gun_poss_arrests,
           sum(violent_arrests)::BIGINT AS violent_arrests, sum(is_arrest)::BIGINT AS total_arrests,
           any_value(x ORDER BY incident_id, street_id, area_id) AS x,
           any_value(y ORDER BY incident_id, street_id, area_id) AS y,
           any_value(ward ORDER BY incident_id, street_id, area_id) AS ward,
           any_value(beat ORDER BY incident_id, street_id, area_id) AS beat,
           any_value(district ORDER BY incident_id, street_id, area_id) AS district,
           any_value(community ORDER BY incident_id, street_id, area_id) AS community,
           any_value(logiclf ORDER BY incident_id, street_id, area_id) AS logiclf,
           any_value(pre_dir ORDER BY incident_id, street_id, area_id) AS pre_dir,
           any_value(street_nam ORDER BY incident_id, street_id, area_id) AS street_nam,
           any_value(street_typ ORDER BY incident_id, street_id, area_id) AS street_typ,
           any_value(case_number ORDER BY incident_id, street_id, area_id) AS case_number
    FROM {{segment_facts}}
    GROUP BY trans_id, year_month, year
)
SELECT *,
       CASE WHEN total_crimes > 0 THEN round_even(total_arrests / total_crimes * 100, 0) / 100
            WHEN total_arrests > 0 THEN 'Infinity'::DOUBLE ELSE 0 END AS total_ar,
       CASE WHEN violent_count > 0 THEN round_even(violent_arrests / violent_count * 100, 0) / 100
            WHEN violent_arrests > 0 THEN 'Infinity'::DOUBLE ELSE 0 END AS vi_ar,
       CASE WHEN gun_poss_count > 0 THEN round_even(gun_poss_arrests / gun_poss_count * 100, 0) / 100
            WHEN gun_poss_arrests > 0 THEN 'Infinity'::DOUBLE ELSE 0 END AS gp_ar
FROM totals
