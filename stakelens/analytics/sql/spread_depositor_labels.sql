-- A breadth-first search from all labelled depositors at once.
WITH RECURSIVE links AS MATERIALIZED ${credential_links},
reached(node, label, steps) USING KEY (node) AS (
    SELECT depositor, label, 0 FROM ${primary_labels} WHERE starts_with(depositor, '0x')
    UNION ALL
    SELECT neighbour, min(label), min(steps) + 1
    FROM reached JOIN links USING (node)
    WHERE neighbour NOT IN (SELECT node FROM recurring.reached)
    GROUP BY neighbour
)
SELECT depositor, label, steps // 2 AS hops
FROM (SELECT DISTINCT depositor FROM ${normalize_deposits} WHERE depositor IS NOT NULL)
LEFT JOIN reached ON node = depositor
