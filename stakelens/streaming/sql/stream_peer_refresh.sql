WITH clients AS (
    SELECT ip, max(client_name) AS execution_client FROM client_lookups GROUP BY ip
    UNION ALL
    SELECT ip, client_name FROM ${fill_client_cache}
)
SELECT node_id, ip, consensus_client, asn, asn_name, execution_client
FROM ${peer_networks} LEFT JOIN clients USING (ip)
