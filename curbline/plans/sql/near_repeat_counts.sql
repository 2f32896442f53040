WITH violent AS (
    SELECT incident_id, x, y, epoch_us(date) AS micros FROM {{classified_points}} WHERE is_violent = 1
), pairs AS (
    SELECT a.incident_id AS earlier, b.incident_id AS later, (b.micros - a.micros) // 1000000 AS seconds
    FROM violent a JOIN violent b ON b.micros > a.micros AND b.micros <= a.micros + 14 * 86400 * 1000000::BIGINT
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 200
)
SELECT incident_id,
       (SELECT count(*) FROM pairs WHERE earlier = incident_id) AS followers,
       (SELECT count(*) FROM pairs WHERE later = incident_id) AS forerunners,
       (SELECT min(seconds) FROM pairs WHERE earlier = incident_id) AS seconds_to_next
FROM violent
