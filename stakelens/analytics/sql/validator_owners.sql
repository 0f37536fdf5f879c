SELECT validatorindex, pubkey, depositor, first_block, coalesce(label, 'Unknown') AS staking_entity,
       (SELECT count(*) FROM ${normalize_deposits} WHERE validator = pubkey) AS deposit_rows
FROM (SELECT validatorindex, min(pubkey) AS pubkey FROM validator_info WHERE validatorindex IS NOT NULL GROUP BY 1)
LEFT JOIN ${key_owners} USING (pubkey)
LEFT JOIN ${primary_labels} USING (depositor)
