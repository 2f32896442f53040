WITH positions AS (SELECT incident_id, longitude, latitude FROM incidents)
SELECT incident_id, x, y FROM {{positions_in_metres}}
