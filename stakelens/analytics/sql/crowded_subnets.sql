WITH placed AS (
    SELECT ip, user_agent.name AS client, string_split(ip, '.') AS octets, count(*) OVER (PARTITION BY ip) AS on_address
    FROM ${current_peers}
)
SELECT array_to_string(octets[:3], '.') || '.0/24' AS subnet, count(*) AS nodes, count(DISTINCT ip) AS addresses,
       count(DISTINCT client) AS clients, first(ip ORDER BY on_address DESC, ip) AS busiest_ip,
       max(on_address) AS busiest_nodes
FROM placed
WHERE len(octets) = 4 AND len([o FOR o IN octets IF TRY_CAST(o AS UTINYINT)::VARCHAR = o]) = 4
GROUP BY subnet
HAVING count(*) >= 5
