WITH spans AS (
    SELECT validatorindex, staking_entity,
           min(activationepoch) FILTER (activationepoch BETWEEN 0 AND 1000000) * 32 AS first_slot,
           min(exitepoch) FILTER (exitepoch BETWEEN 0 AND 1000000) * 32 AS exit_slot
    FROM validator_info JOIN ${validator_owners} USING (validatorindex)
    GROUP BY ALL
), chances AS (
    SELECT staking_entity, validatorindex = proposer_index AS proposed, 1 / count(*) OVER block AS chance
    FROM (SELECT DISTINCT proposer_index, slot FROM block_proposals)
    JOIN spans ON slot >= first_slot AND (exit_slot IS NULL OR slot < exit_slot)
    WINDOW block AS (PARTITION BY proposer_index, slot)
    QUALIFY bool_or(proposed) OVER block
)
SELECT staking_entity, count(*) FILTER (proposed) AS blocks, fsum(chance) AS expected_blocks,
       blocks / expected_blocks AS luck
FROM chances
GROUP BY staking_entity
