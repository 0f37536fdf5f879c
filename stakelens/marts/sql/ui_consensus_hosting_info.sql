SELECT consensus_client, hosting_provider_name, sum(on_address)::BIGINT AS total_nodes,
       TIMESTAMPTZ '2022-11-15 00:00:00+00' AS last_updated
FROM (SELECT *, count(*) OVER (PARTITION BY ip) AS on_address FROM ${peer_networks} WHERE ip IS NOT NULL)
GROUP BY ALL
