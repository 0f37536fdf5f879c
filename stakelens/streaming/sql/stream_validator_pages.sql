SELECT 'validator_info' AS feed, response_id, validatorindex, pubkey, balance FROM ${read_validator_info}
UNION ALL BY NAME
SELECT 'validator_performance' AS feed, response_id, validatorindex, performance31d FROM ${read_validator_performance}
