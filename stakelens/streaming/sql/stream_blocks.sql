SELECT DISTINCT proposer_index, slot, predicted_client, to_timestamp(1606824023 + 12 * slot) AS slot_time
FROM ${delivered_blocks}
WHERE slot IS NOT NULL
