WITH counts AS (
    SELECT consensus_client, hosting_provider_name AS provider, count(*) AS n FROM ${peer_networks}
    WHERE hosting_provider_name IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(n) OVER ranking AS so_far,
           sum(n) OVER (PARTITION BY consensus_client)::BIGINT AS nodes
    FROM counts
    WINDOW ranking AS (PARTITION BY consensus_client ORDER BY n DESC, provider)
)
SELECT consensus_client, nodes, count(*) AS providers, arg_min(provider, place) AS top_provider,
       max(n) / nodes AS top_share, min(place) FILTER (2 * so_far > nodes) AS providers_for_half
FROM ranked
GROUP BY consensus_client, nodes
