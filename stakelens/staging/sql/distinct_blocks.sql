SELECT proposer_index AS validator_index, slot, make_timestamp((1606824023 + 12 * slot) * 1000000)::DATE AS day,
       min(predicted_client) AS client
FROM block_proposals
WHERE proposer_index IS NOT NULL AND slot IS NOT NULL AND predicted_client IS NOT NULL
GROUP BY ALL
