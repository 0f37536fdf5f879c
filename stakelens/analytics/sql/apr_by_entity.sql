SELECT staking_entity, n AS validators, list_avg(aprs) AS mean_apr, aprs[(n + 3) // 4] AS q1_apr,
       aprs[(n + 1) // 2] AS median_apr, aprs[(3 * n + 3) // 4] AS q3_apr
FROM (
    SELECT staking_entity, count(*) AS n, list(reward::HUGEINT * 12 / 32000000000 ORDER BY reward) AS aprs
    FROM ${validator_owners} JOIN ${monthly_rewards} USING (validatorindex)
    GROUP BY staking_entity
)
