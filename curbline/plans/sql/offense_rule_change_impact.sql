WITH respelled AS (
    SELECT * REPLACE (
        if(upper(trim(primary_type, ' ')) = 'CRIMINAL SEXUAL ASSAULT', 'CRIM SEXUAL ASSAULT',
           upper(trim(primary_type, ' '))) AS primary_type
    )
    FROM incidents
), reclassified AS (
    WITH incidents AS (FROM respelled)
    SELECT f.*, is_agg_assault * (lower(description) LIKE '%non-agg%' IS TRUE)::INTEGER AS cleared
    FROM {{offense_features}} f JOIN incidents USING (incident_id)
), revised AS (
    SELECT * EXCLUDE (cleared) REPLACE (
        is_agg_assault - cleared AS is_agg_assault, is_violent - cleared AS is_violent,
        violent_gun * (1 - cleared) AS violent_gun
    )
    FROM reclassified
), old_flags AS (
    UNPIVOT {{offense_features}} ON COLUMNS(* EXCLUDE (incident_id, primary_type)) INTO NAME flag VALUE was
), new_flags AS (
    UNPIVOT revised ON COLUMNS(* EXCLUDE (incident_id, primary_type)) INTO NAME flag VALUE now
)
SELECT year(date)::INTEGER AS year, flag, sum(was)::BIGINT AS old_count, sum(now)::BIGINT AS new_count,
       count(*) FILTER (now > was) AS gained, count(*) FILTER (now < was) AS lost
FROM old_flags JOIN new_flags USING (incident_id, flag) JOIN incidents USING (incident_id)
WHERE year(date) BETWEEN 2014 AND 2026
GROUP BY 1, 2
