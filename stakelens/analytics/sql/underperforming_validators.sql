WITH rewards AS ${client_rewards},
quartiles AS (
    SELECT client, sorted[(n + 3) // 4] AS q1, sorted[(3 * n + 3) // 4] AS q3
    FROM (SELECT client, count(*) AS n, list(reward ORDER BY reward) AS sorted FROM rewards GROUP BY client)
)
SELECT validator_index, client, reward, q1 - 3 * (q3 - q1) AS threshold
FROM rewards JOIN quartiles USING (client)
WHERE reward < threshold
