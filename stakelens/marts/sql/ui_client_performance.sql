SELECT client, validator_index AS validator, apr, TIMESTAMPTZ '2022-11-15 00:00:00+00' AS last_updated
FROM ${latest_client_per_validator} JOIN ${displayed_returns} ON validator_index = validatorindex
