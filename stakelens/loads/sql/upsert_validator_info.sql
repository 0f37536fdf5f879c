WITH fed AS (
    SELECT records.*, run_at FROM ${read_validator_info} records JOIN feed_responses USING (response_id)
)
SELECT validatorindex, pubkey, status, balance, lastattestationslot,
       CASE
           WHEN run_at IS NULL THEN 'kept'
           WHEN validatorindex IN (SELECT validatorindex FROM validator_info) THEN 'updated'
           ELSE 'inserted'
       END AS action
FROM (FROM fed UNION ALL BY NAME FROM validator_info)
WHERE validatorindex IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY validatorindex
    ORDER BY run_at DESC NULLS LAST, response_id DESC, lastattestationslot DESC NULLS LAST,
             balance DESC NULLS LAST, status DESC NULLS LAST, pubkey DESC NULLS LAST
) = 1
