SELECT label AS depositor_label, apr, TIMESTAMPTZ '2022-11-15 00:00:00+00' AS last_updated
FROM ${deposit_validator_bridge}
JOIN depositor_labels USING (depositor)
JOIN ${displayed_returns} USING (validatorindex)
