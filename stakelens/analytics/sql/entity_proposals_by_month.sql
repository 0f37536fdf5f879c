WITH counts AS (
    SELECT date_trunc('month', make_timestamp((1606824023 + 12 * slot) * 1000000))::DATE AS month,
           coalesce(staking_entity, 'Unknown') AS staking_entity,
           count(*) AS blocks, count(DISTINCT proposer_index) AS proposers
    FROM (SELECT DISTINCT proposer_index, slot FROM block_proposals)
    LEFT JOIN ${validator_owners} ON proposer_index = validatorindex
    WHERE proposer_index IS NOT NULL AND slot IS NOT NULL
    GROUP BY ALL
)
SELECT *, blocks / sum(blocks) OVER (PARTITION BY month) AS share FROM counts
