SELECT response_id, position,
       TRY_CAST(integers['validatorindex'] AS BIGINT) AS validatorindex,
       texts['pubkey'] AS pubkey,
       integers['activationeligibilityepoch']::DECIMAL(20, 0) AS activationeligibilityepoch,
       integers['activationepoch']::DECIMAL(20, 0) AS activationepoch,
       integers['exitepoch']::DECIMAL(20, 0) AS exitepoch,
       integers['withdrawableepoch']::DECIMAL(20, 0) AS withdrawableepoch,
       TRY_CAST(integers['balance'] AS BIGINT) AS balance,
       TRY_CAST(integers['effectivebalance'] AS BIGINT) AS effectivebalance,
       TRY_CAST(integers['lastattestationslot'] AS BIGINT) AS lastattestationslot,
       texts['name'] AS name,
       flags['slashed']::BOOLEAN AS slashed,
       texts['status'] AS status,
       texts['withdrawalcredentials'] AS withdrawalcredentials
FROM ${delivered_objects}
WHERE feed = 'validator_info'
