SELECT to_timestamp(floor((1606824023 + 12 * slot) / 3600) * 3600) AS hour_start, predicted_client,
       count(*) AS proposals, max(slot) AS last_slot
FROM block_proposals
WHERE slot IS NOT NULL
GROUP BY ALL
