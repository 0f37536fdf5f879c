SELECT validator_index, client, reward
FROM ${current_clients} JOIN ${monthly_rewards} ON validator_index = validatorindex
