WITH counts AS {{yearly_street_counts}}, panel AS (
    SELECT year, trans_id, coalesce(yearly_violent_count, 0) AS v
    FROM (SELECT DISTINCT year FROM counts)
    CROSS JOIN (SELECT DISTINCT trans_id FROM streets WHERE trans_id IS NOT NULL)
    LEFT JOIN counts USING (year, trans_id)
), ranked AS (
    SELECT *, row_number() OVER worst_first AS place, sum(v) OVER worst_first AS so_far,
           nullif(sum(v) OVER (PARTITION BY year), 0) AS total
    FROM panel
    WINDOW worst_first AS (PARTITION BY year ORDER BY v DESC, trans_id)
), levels AS (
    SELECT year, v, count(*) AS n FROM panel GROUP BY ALL
), differences AS (
    SELECT year, sum(p.n * q.n * abs(p.v - q.v)) AS spread FROM levels p JOIN levels q USING (year) GROUP BY year
)
SELECT year, count(*) AS network_segments, sum(v)::BIGINT AS violent_count, count(*) FILTER (v > 0) AS violent_segments,
       min(place) FILTER (4 * so_far >= total) AS segments_for_25,
       min(place) FILTER (2 * so_far >= total) AS segments_for_50,
       spread / (2 * count(*) * total) AS gini
FROM ranked JOIN differences USING (year)
GROUP BY year, spread, total
