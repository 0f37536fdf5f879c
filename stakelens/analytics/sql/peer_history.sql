WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY exported_at)
              - row_number() OVER (PARTITION BY node_id, ip, client, version ORDER BY exported_at) AS island
    FROM (SELECT DISTINCT node_id, exported_at, ip, user_agent.name AS client, user_agent.version AS version FROM peers)
)
SELECT node_id, min(exported_at) AS valid_from,
       lead(min(exported_at)) OVER (PARTITION BY node_id ORDER BY min(exported_at)) AS valid_to,
       ip, client, version, count(*) AS exports
FROM islands
GROUP BY node_id, ip, client, version, island
