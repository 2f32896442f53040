WITH cells AS (
    SELECT floor(x / 200)::BIGINT AS cell_x, floor(y / 200)::BIGINT AS cell_y, sum(is_violent)::BIGINT AS violent_count
    FROM {{classified_points}}
    GROUP BY ALL
), neighbourhoods AS (
    SELECT own.*, count(*)::INTEGER AS local_cells, sum(near.violent_count)::BIGINT AS local_violent
    FROM cells own JOIN cells near ON abs(own.cell_x - near.cell_x) <= 1 AND abs(own.cell_y - near.cell_y) <= 1
    GROUP BY ALL
)
SELECT neighbourhoods.*,
       CASE WHEN s > 0 AND local_cells < n
            THEN (local_violent - m * local_cells) / (s * sqrt(local_cells * (n - local_cells) / (n - 1)))
       END AS z_score,
       CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM neighbourhoods, (SELECT count(*) AS n, avg(violent_count) AS m, stddev_pop(violent_count) AS s FROM cells)
