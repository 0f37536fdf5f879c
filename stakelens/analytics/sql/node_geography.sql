WITH placed AS (
    SELECT *, unnest(['world', 'country', 'city']) AS level FROM ${current_peers}
)
SELECT level,
       if(level = 'world', NULL, coalesce(geo_location.country, 'Unknown')) AS country,
       if(level = 'city', coalesce(geo_location.city, 'Unknown'), NULL) AS city,
       count(*) AS nodes, count(DISTINCT ip) AS addresses, count(*) FILTER (sync.status) AS synced,
       count(*) FILTER (geo_location.asn.type = 'hosting') AS hosted
FROM placed
GROUP BY ALL
