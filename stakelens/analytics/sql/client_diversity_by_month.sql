WITH counts AS (
    SELECT date_trunc('month', day)::DATE AS month, client, count(*) AS n FROM ${distinct_blocks} GROUP BY ALL
)
SELECT month, sum(n)::BIGINT AS blocks, count(*) AS clients, first(client ORDER BY n DESC, client) AS top_client,
       max(share) AS top_share, sum(share * share) AS concentration, 3 * max(n) > 2 * sum(n) AS supermajority
FROM (SELECT *, n / sum(n) OVER (PARTITION BY month) AS share FROM counts)
GROUP BY month
