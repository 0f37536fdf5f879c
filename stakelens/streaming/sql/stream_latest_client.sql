SELECT proposer_index AS validator_index,
       min(slot) AS first_slot, first(predicted_client ORDER BY slot, predicted_client) AS first_client,
       max(slot) AS latest_slot, first(predicted_client ORDER BY slot DESC, predicted_client) AS latest_client,
       count(*) AS proposals
FROM block_proposals
WHERE proposer_index IS NOT NULL AND slot IS NOT NULL AND predicted_client IS NOT NULL
GROUP BY proposer_index
