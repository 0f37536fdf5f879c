SELECT date_trunc('month', day)::DATE AS month, from_client, client AS to_client,
       count(*) AS switches, count(DISTINCT validator_index) AS validators
FROM (SELECT *, lag(client) OVER (PARTITION BY validator_index ORDER BY slot) AS from_client FROM ${distinct_blocks})
WHERE from_client <> client
GROUP BY ALL
