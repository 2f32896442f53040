SELECT incident_id, street_id, area_id, case_number, date, year, year_month, primary_type, arrest, domestic,
       beat, district, ward, community_area, community, s.trans_id, pre_dir, logiclf, street_nam, street_typ,
       x, y, distance_m, enforcement_driven, domestic_battery, domestic_violence, simple_cannabis, is_gun,
       gun_possession, crim_sex_offense, is_agg_assault, is_violent, is_burglary, is_homicide, is_theft,
       is_domestic, is_robbery, violent_gun, is_arrest,
       is_arrest * is_gun AS gun_arrests,
       is_arrest * gun_possession AS gun_poss_arrests,
       is_arrest * is_robbery AS robbery_arrests,
       is_arrest * is_violent AS violent_arrests,
       is_arrest * is_homicide AS homicide_arrests,
       is_arrest * is_agg_assault AS agg_assault_arrests,
       is_arrest * is_theft AS theft_arrests
FROM {{classified_points}}
JOIN {{nearest_street}} USING (incident_id)
JOIN streets s USING (street_id)
JOIN {{numbered_areas}} USING (community_area)
WHERE community IS NOT NULL
