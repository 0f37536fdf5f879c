SELECT proposer_index, slot, to_timestamp(1606824023 + 12 * slot) AS slot_time, predicted_client
FROM block_proposals
WHERE proposer_index IS NOT NULL
QUALIFY slot = min(slot) OVER (PARTITION BY proposer_index)
