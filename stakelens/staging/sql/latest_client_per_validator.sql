SELECT proposer_index AS validator_index, predicted_client AS client
FROM block_proposals
WHERE proposer_index IS NOT NULL
QUALIFY slot = max(slot) OVER (PARTITION BY proposer_index)
