WITH funding AS (
    SELECT validator AS pubkey, date_trunc('second', make_timestamp(epoch_us(min(block_time)))) AS funded_at
    FROM ${normalize_deposits}
    WHERE validator IS NOT NULL AND block_time IS NOT NULL
    GROUP BY validator
), activation AS (
    SELECT pubkey, 1606824023 + 384 * min(activationepoch)::BIGINT AS activated_at FROM validator_info
    WHERE activationepoch BETWEEN 0 AND 1000000
    GROUP BY pubkey
), waits AS (
    SELECT date_trunc('month', funded_at)::DATE AS month, activated_at - epoch(funded_at)::BIGINT AS wait
    FROM funding LEFT JOIN activation USING (pubkey)
)
SELECT month, count(*) AS funded, count(wait) AS activated,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_seconds, max(wait) AS max_wait_seconds
FROM waits
GROUP BY month
