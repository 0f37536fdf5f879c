SELECT proposer_index, slot, predicted_client, TIMESTAMPTZ '2022-11-15 00:00:00+00' AS last_updated
FROM ${delivered_blocks}
WHERE slot > (SELECT coalesce(max(slot), -1) FROM block_proposals)
