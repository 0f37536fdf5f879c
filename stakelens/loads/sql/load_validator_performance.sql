SELECT * EXCLUDE (response_id, position) FROM ${read_validator_performance}
WHERE validatorindex > (SELECT coalesce(max(validatorindex), -1) FROM validator_performance)
