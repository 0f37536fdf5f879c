-- Passes the smallest address along the links until nothing changes.
WITH RECURSIVE links AS MATERIALIZED ${credential_links},
smallest(node, cluster_id) USING KEY (node) AS (
    SELECT DISTINCT depositor, depositor FROM ${normalize_deposits} WHERE depositor IS NOT NULL
    UNION ALL
    SELECT neighbour, min(smallest.cluster_id)
    FROM smallest JOIN links USING (node) LEFT JOIN recurring.smallest known ON known.node = neighbour
    WHERE known.cluster_id IS NULL OR smallest.cluster_id < known.cluster_id
    GROUP BY neighbour
)
SELECT node AS depositor, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM smallest
WHERE starts_with(node, '0x')
