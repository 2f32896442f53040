WITH totals AS (
    SELECT community, year, sum(gun_possession)::BIGINT AS gun_poss_count, sum(gun_arrests)::BIGINT AS any_gun_arrests,
           sum(gun_poss_arrests)::BIGINT AS possession_arrests
    FROM {{segment_facts}}
    GROUP BY ALL
)
SELECT *, any_gun_arrests - possession_arrests AS extra_arrests,
       CASE WHEN gun_poss_count > 0 THEN round_even(any_gun_arrests / gun_poss_count * 100 * 100, 0) / 100
            WHEN any_gun_arrests > 0 THEN 'Infinity'::DOUBLE END AS any_gun_rate,
       CASE WHEN gun_poss_count > 0 THEN round_even(possession_arrests / gun_poss_count * 100 * 100, 0) / 100
            WHEN possession_arrests > 0 THEN 'Infinity'::DOUBLE END AS possession_rate
FROM totals
