SELECT community, row_number() OVER ranked::INTEGER AS place,
       trans_id, violent_incidents, violent_arrests, total_incidents,
       violent_incidents / sum(violent_incidents) OVER (PARTITION BY community) AS violent_share,
       sum(violent_incidents) OVER ranked / sum(violent_incidents) OVER (PARTITION BY community) AS running_share
FROM {{community_street_summary}}
WHERE violent_incidents > 0
WINDOW ranked AS (PARTITION BY community ORDER BY violent_incidents DESC, total_incidents DESC, trans_id)
QUALIFY place <= 10
