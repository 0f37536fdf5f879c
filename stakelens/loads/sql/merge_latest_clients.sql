WITH fed AS (
    SELECT proposer_index AS validator_index, slot AS new_slot, predicted_client AS new_client
    FROM ${delivered_blocks}
    WHERE proposer_index IS NOT NULL AND slot IS NOT NULL AND predicted_client IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY proposer_index ORDER BY slot DESC, predicted_client) = 1
)
SELECT validator_index, slot AS old_slot, client AS old_client, new_slot, new_client
FROM fed LEFT JOIN ${current_clients} USING (validator_index)
WHERE slot IS NULL OR new_slot > slot
