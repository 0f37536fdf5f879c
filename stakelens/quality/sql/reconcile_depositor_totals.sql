WITH expected AS (
    SELECT '0x' || substr(depositor, 3) AS depositor, (32 * count(*))::DECIMAL(28, 9) AS expected_eth
    FROM (SELECT DISTINCT * FROM deposits)
    GROUP BY 1
), reported AS (
    SELECT depositor, max(eth_deposited) AS reported_eth FROM depositor_info GROUP BY depositor
)
SELECT depositor, expected_eth, reported_eth,
       CASE
           WHEN reported_eth IS NULL THEN 'not_reported'
           WHEN expected_eth IS NULL THEN 'no_deposits'
           WHEN reported_eth > expected_eth THEN 'reported_higher'
           ELSE 'reported_lower'
       END AS finding
FROM expected FULL JOIN reported USING (depositor)
WHERE depositor IS NOT NULL AND expected_eth IS DISTINCT FROM reported_eth
