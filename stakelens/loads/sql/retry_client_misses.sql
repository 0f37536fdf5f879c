WITH misses AS (
    SELECT ip, max(last_updated) AS looked_up_at FROM client_lookups
    GROUP BY ip
    HAVING bool_and(coalesce(client_name, '') = '')
)
SELECT ip, client_id, client_name, fetched_at AS last_updated
FROM ${extract_node_clients} JOIN misses USING (ip)
WHERE fetched_at > looked_up_at AND client_name <> ''
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY fetched_at DESC) = 1
