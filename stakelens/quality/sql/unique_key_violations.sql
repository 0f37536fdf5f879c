SELECT *, count(*) AS row_count
FROM (
    SELECT 'validator' AS rule, validatorindex AS validator_index, NULL::BIGINT AS slot FROM ${distinct_validator_info}
    UNION ALL
    SELECT 'block', proposer_index, slot FROM block_proposals WHERE slot IS NOT NULL
    UNION ALL
    SELECT 'latest_client', validator_index, NULL FROM ${latest_client_per_validator}
)
WHERE validator_index IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
