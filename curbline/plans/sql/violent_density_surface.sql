WITH reaches AS (
    SELECT floor(x / 100)::BIGINT + dx AS cell_x, floor(y / 100)::BIGINT + dy AS cell_y,
           sqrt((100 * cell_x + 50 - x) ^ 2 + (100 * cell_y + 50 - y) ^ 2) AS d
    FROM {{classified_points}}, range(-4, 5) AS east(dx), range(-4, 5) AS north(dy)
    WHERE is_violent = 1
)
SELECT cell_x, cell_y, count(*) AS point_count, sum(1000000 * 3 / (pi() * 250 ^ 2) * (1 - (d / 250) ^ 2) ^ 2) AS density
FROM reaches
WHERE d < 250
GROUP BY cell_x, cell_y
