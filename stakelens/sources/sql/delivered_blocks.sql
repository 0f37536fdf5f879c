SELECT response_id, run_at, position,
       TRY_CAST(integers['proposer_index'] AS BIGINT) AS proposer_index,
       TRY_CAST(integers['slot'] AS BIGINT) AS slot,
       texts['best_guess_single'] AS predicted_client
FROM ${delivered_objects}
WHERE feed = 'blocks'
