SELECT depositor, validatorindex FROM ${normalize_deposits} JOIN validator_info ON validator = pubkey
