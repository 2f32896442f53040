WITH segments AS (
    SELECT community, year, trans_id, sum(is_violent) AS v, sum(gun_poss_arrests) AS g
    FROM {{segment_facts}}
    GROUP BY ALL
)
SELECT community, year,
       count(*) FILTER (v > 0 AND g > 0) AS both_segments, count(*) FILTER (v > 0 AND g = 0) AS violent_only,
       count(*) FILTER (v = 0 AND g > 0) AS arrest_only, count(*) FILTER (v = 0 AND g = 0) AS neither,
       sum(g)::BIGINT AS possession_arrests, sum(g * sign(v)) / nullif(sum(g), 0) AS share_on_violent,
       both_segments / nullif(count(*) - neither, 0) AS "overlap"
FROM segments
GROUP BY community, year
