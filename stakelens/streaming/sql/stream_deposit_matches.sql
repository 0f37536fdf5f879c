SELECT pubkey, validatorindex, block_number,
       deposit.response_id AS deposit_response_id, record.response_id AS validator_response_id
FROM ${read_validator_info} record
JOIN feed_responses page USING (response_id)
JOIN ${delivered_deposits} deposit ON '0x' || substr(validator, 3) = pubkey
WHERE deposit.feed = 'deposits' AND page.run_at BETWEEN deposit.run_at AND deposit.run_at + INTERVAL 72 HOUR
