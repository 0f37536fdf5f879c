SELECT make_timestamp((1606824023 + 12 * slot) * 1000000)::DATE AS slot_date, predicted_client,
       count(*) AS total_proposals
FROM block_proposals
GROUP BY ALL
