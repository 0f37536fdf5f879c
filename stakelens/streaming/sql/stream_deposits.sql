SELECT response_id, block_number, block_time,
       '0x' || substr(COLUMNS(['depositor', 'validator', 'withdrawal_credential']), 3)
FROM ${delivered_deposits}
WHERE block_number > 11052984
