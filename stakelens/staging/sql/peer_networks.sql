-- Current peers with their operator, by comparing addresses as numbers with each network's range.
WITH current AS ${current_peers},
networks AS (
    SELECT *, split_part(network, '/', 1) AS address, split_part(network, '/', 2)::INTEGER AS length
    FROM ${classify_hosting_provider}
    WHERE regexp_full_match(network, '[^/]+/[0-9]{1,3}')
), spelled AS (
    SELECT address, string_split(address, '::') AS sides,
           if(sides[1] = '', [], string_split(sides[1], ':')) AS head,
           if(coalesce(sides[2], '') = '', [], string_split(sides[2], ':')) AS tail,
           CASE
               WHEN len(sides) = 1 THEN head
               WHEN len(sides) = 2 AND len(head) + len(tail) < 8 THEN list_resize(head, 8 - len(tail), '0') || tail
           END AS groups,
           string_split(address, '.') AS octets
    FROM (SELECT ip AS address FROM current UNION SELECT address FROM networks)
), numbers AS (
    SELECT address, 32 AS width,
           list_reduce([TRY_CAST(o AS UHUGEINT) FOR o IN octets], lambda a, b: (a << 8::UHUGEINT) | b) AS number
    FROM spelled
    WHERE len(octets) = 4 AND len([o FOR o IN octets IF TRY_CAST(o AS UTINYINT)::VARCHAR = o]) = 4
    UNION ALL
    SELECT address, 128,
           list_reduce([TRY_CAST('0x' || g AS INTEGER)::UHUGEINT FOR g IN groups], lambda a, b: (a << 16::UHUGEINT) | b)
    FROM spelled
    WHERE len(groups) = 8 AND len([g FOR g IN groups IF regexp_full_match(g, '[0-9a-fA-F]{1,4}')]) = 8
), ranges AS (
    SELECT *, (~0::UHUGEINT) >> (128 - width + length)::UHUGEINT AS hosts,
           number & (~hosts) AS low, number | hosts AS high
    FROM networks JOIN numbers USING (address)
    WHERE length <= width
), best AS (
    SELECT a.address AS ip, if(asn_name IS NULL, NULL, asn) AS asn, asn_name, hosting_provider_name
    FROM numbers a JOIN ranges r ON a.number BETWEEN r.low AND r.high AND a.width - r.width = 0
    QUALIFY row_number() OVER (PARTITION BY a.address ORDER BY length DESC, network) = 1
)
SELECT node_id, ip, user_agent.name AS consensus_client, asn, asn_name, hosting_provider_name
FROM current LEFT JOIN best USING (ip)
