SELECT ip, client_id, client_name, TIMESTAMPTZ '2022-11-15 00:00:00+00' AS last_updated
FROM ${extract_node_clients}
SEMI JOIN ${current_peers} USING (ip)
ANTI JOIN client_lookups USING (ip)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY fetched_at) = 1
