SELECT client, n AS validators, list_avg(aprs) AS mean_apr, aprs[1] AS min_apr, aprs[(n + 3) // 4] AS q1_apr,
       aprs[(n + 1) // 2] AS median_apr, aprs[(3 * n + 3) // 4] AS q3_apr, aprs[n] AS max_apr
FROM (
    SELECT client, count(*) AS n, list(reward::HUGEINT * 12 / 32000000000 ORDER BY reward) AS aprs
    FROM ${client_rewards}
    GROUP BY client
)
