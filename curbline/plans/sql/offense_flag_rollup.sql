WITH flags AS (
    UNPIVOT {{offense_features}} ON COLUMNS(* EXCLUDE (incident_id, primary_type)) INTO NAME flag VALUE raised
), areas AS (
    SELECT incident_id, year, is_arrest, unnest(['city', 'district', 'beat', 'ward']) AS area_level,
           unnest(['all', district::VARCHAR, beat::VARCHAR, ward::VARCHAR]) AS code
    FROM {{classified_incidents}}
)
SELECT area_level, coalesce(code, 'unknown') AS area_code, year, flag, sum(raised)::BIGINT AS flagged,
       sum(raised * is_arrest)::BIGINT AS flagged_arrests, flagged / count(*) AS flag_share,
       flagged_arrests / flagged AS arrest_rate
FROM areas JOIN flags USING (incident_id)
GROUP BY 1, 2, 3, 4
HAVING flagged > 0
