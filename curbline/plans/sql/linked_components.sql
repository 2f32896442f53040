-- Each row of the relation `nodes` (node) with the least node that the symmetric relation `links` (a, b) leads to.
WITH RECURSIVE labels(node, component) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT b, min(changed.component)
    FROM labels changed JOIN links ON a = changed.node JOIN recurring.labels known ON known.node = b
    WHERE changed.component < known.component
    GROUP BY b
)
SELECT * FROM labels
