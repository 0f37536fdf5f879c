SELECT user_agent.name AS consensus_client, client_name AS execution_client, count(*) AS total_nodes,
       TIMESTAMPTZ '2022-11-15 00:00:00+00' AS last_updated
FROM ${current_peers} LEFT JOIN client_lookups USING (ip)
GROUP BY ALL
