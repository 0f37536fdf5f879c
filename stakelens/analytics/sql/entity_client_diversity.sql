WITH counts AS (
    SELECT staking_entity, client, count(*) AS n
    FROM ${validator_owners} JOIN ${current_clients} ON validatorindex = validator_index
    GROUP BY ALL
)
SELECT staking_entity, sum(n)::BIGINT AS validators, count(*) AS clients,
       first(client ORDER BY n DESC, client) AS top_client, max(share) AS top_share, sum(share * share) AS concentration
FROM (SELECT *, n / sum(n) OVER (PARTITION BY staking_entity) AS share FROM counts)
GROUP BY staking_entity
