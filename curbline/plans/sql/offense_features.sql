WITH texts AS (
    SELECT incident_id, primary_type AS given_type, coalesce(primary_type, '') AS kind,
           coalesce(description, '') AS exact_text, lower(exact_text) AS text, domestic IS TRUE AS at_home
    FROM incidents
), flags AS (
    SELECT incident_id, given_type,
           kind IN ('CONCEALED CARRY LICENSE VIOLATION', 'GAMBLING', 'INTERFERENCE WITH PUBLIC OFFICER',
                    'LIQUOR LAW VIOLATION', 'NARCOTICS', 'OBSCENITY', 'OTHER NARCOTIC VIOLATION', 'PROSTITUTION',
                    'WEAPONS VIOLATION') AS enforcement_driven,
           text LIKE '%dom%' AS domestic_battery,
           domestic_battery OR (at_home AND kind IN ('BATTERY', 'ASSAULT', 'CRIM SEXUAL ASSAULT')) AS domestic_violence,
           kind = 'NARCOTICS'
               AND exact_text IN ('POSS: CANNABIS 30GMS OR LESS', 'MANU/DEL:CANNABIS 10GM OR LESS') AS simple_cannabis,
           regexp_matches(text, 'gun|firearm') AS is_gun,
           is_gun AND regexp_matches(text, 'unlawful poss|possession|register|report') AS gun_possession,
           kind IN ('CRIM SEXUAL ASSAULT', 'CRIMINAL SEXUAL ABUSE', 'AGG CRIMINAL SEXUAL ABUSE') AS crim_sex_offense,
           kind = 'ASSAULT' AND text LIKE '%agg%' AS is_agg_assault,
           kind IN ('ROBBERY', 'HOMICIDE') OR crim_sex_offense OR is_agg_assault AS is_violent,
           kind = 'BURGLARY' AS is_burglary,
           kind = 'HOMICIDE' AS is_homicide,
           kind = 'THEFT' AS is_theft,
           at_home AS is_domestic,
           kind = 'ROBBERY' AS is_robbery,
           is_violent AND is_gun AS violent_gun
    FROM texts
)
SELECT incident_id, if(simple_cannabis, 'NARCOTICS-CANNABIS', given_type) AS primary_type,
       COLUMNS(* EXCLUDE (incident_id, given_type))::INTEGER
FROM flags
