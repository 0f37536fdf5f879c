SELECT row_number() OVER (ORDER BY ip)::INTEGER AS position, ip
FROM (SELECT ip FROM ${current_peers} EXCEPT SELECT ip FROM client_lookups EXCEPT SELECT ip FROM node_pages)
WHERE ip IS NOT NULL
QUALIFY position <= 150
