WITH totals AS (
    SELECT community, trans_id, count(case_number) AS total_incidents, sum(is_violent)::BIGINT AS violent_incidents,
           sum(gun_possession)::BIGINT AS gun_poss_count, sum(is_arrest)::BIGINT AS total_arrests,
           sum(violent_arrests)::BIGINT AS violent_arrests, sum(gun_poss_arrests)::BIGINT AS gun_poss_arrests
    FROM {{segment_facts}}
    GROUP BY community, trans_id
)
SELECT *,
       if(total_incidents = 0, 0, total_arrests / total_incidents) AS total_ar,
       if(violent_incidents = 0, 0, violent_arrests / violent_incidents) AS vi_ar,
       if(gun_poss_count = 0, 0, gun_poss_arrests / gun_poss_count) AS gp_ar
FROM totals
