WITH outlines AS (
    SELECT f.community, any_value(geometry ORDER BY trans_id, incident_id, area_id) AS comm_geom
    FROM {{segment_facts}} f JOIN communities USING (area_id)
    GROUP BY f.community
)
SELECT community, count(*) AS total_streets, sum(COLUMNS('_(incidents|count|arrests)$'))::BIGINT, comm_geom,
       round_even(count_if(gun_poss_count > 0) / count(*) * 100 * 100, 0) / 100 AS pct_streets_with_gun_possession,
       round_even(count_if(gun_poss_arrests > 0) / count(*) * 100 * 100, 0) / 100
           AS pct_streets_with_gun_possession_arrest,
       round_even(count_if(violent_incidents > 0) / count(*) * 100 * 100, 0) / 100 AS pct_streets_with_violent_incident,
       round_even(count_if(violent_arrests > 0) / count(*) * 100 * 100, 0) / 100 AS pct_streets_with_violent_arrest
FROM {{community_street_summary}} JOIN outlines USING (community)
GROUP BY community, comm_geom
