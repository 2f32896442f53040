WITH facts AS MATERIALIZED (
    SELECT community, trans_id, 12 * year + month(date) - 1 AS happened, is_violent, gun_poss_arrests
    FROM {{enrich_incidents}}
    WHERE trans_id IS NOT NULL
), months AS (SELECT unnest(range(min(happened) + 6, max(happened) - 5)) AS month FROM facts),
panel AS (
    SELECT community, trans_id, month,
           count(*) FILTER (is_violent = 1 AND month - happened BETWEEN 1 AND 6) AS violent_before,
           count(*) FILTER (is_violent = 1 AND happened - month BETWEEN 1 AND 6) AS violent_after,
           bool_or(gun_poss_arrests = 1 AND happened = month) AS treated
    FROM facts, months
    GROUP BY community, trans_id, month
    HAVING NOT bool_or(gun_poss_arrests = 1 AND month - happened BETWEEN 1 AND 6)
)
SELECT community, trans_id, printf('%04d-%02d', month // 12, month % 12 + 1) AS year_month, violent_before,
       violent_after, count(*) FILTER (NOT treated) OVER alike AS control_count,
       avg(violent_after) FILTER (NOT treated) OVER alike AS control_after,
       violent_after - control_after AS excess_after
FROM panel
WINDOW alike AS (PARTITION BY community, month, violent_before)
QUALIFY treated
