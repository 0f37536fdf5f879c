SELECT texts['depositor'] AS depositor,
       TRY_CAST(map_concat(integers, fractions)['eth_deposited'] AS DECIMAL(28, 9)) AS eth_deposited,
       TRY_CAST(map_concat(integers, fractions)['eth_deposited_last_30days'] AS DECIMAL(28, 9))
           AS eth_deposited_last_30days
FROM ${complete_results}
WHERE feed = 'depositor_info'
UNION ALL
SELECT * FROM depositor_info WHERE 'depositor_info' NOT IN (SELECT feed FROM ${latest_complete_runs})
