SELECT * EXCLUDE (response_id, position) FROM ${read_validator_info}
WHERE validatorindex > (SELECT coalesce(max(validatorindex), -1) FROM validator_info)
