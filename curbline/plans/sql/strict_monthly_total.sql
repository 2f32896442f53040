WITH totals AS (
    SELECT year_month, year,
           sum(is_violent)::BIGINT AS total_violent_count, sum(gun_possession)::BIGINT AS total_gun_poss_count,
           sum(violent_arrests)::BIGINT AS total_violent_arrests,
           sum(gun_poss_arrests)::BIGINT AS total_gun_poss_arrests
    FROM {{segment_facts}} SEMI JOIN {{snap_to_street}} USING (incident_id, street_id)
    GROUP BY year_month, year
)
SELECT * FROM {{totals_with_rates}}
