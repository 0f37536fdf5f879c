SELECT coalesce(label, 'Unknown') AS staking_entity, client, count(*) AS tot_validators,
       TIMESTAMPTZ '2022-11-15 00:00:00+00' AS last_updated
FROM ${deposit_validator_bridge}
JOIN ${latest_client_per_validator} ON validatorindex = validator_index
LEFT JOIN depositor_labels USING (depositor)
GROUP BY ALL
ORDER BY staking_entity, client NULLS FIRST
