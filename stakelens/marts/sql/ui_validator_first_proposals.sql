SELECT strftime(make_timestamp(epoch_us(slot_time)), '%Y-%m-01') AS first_proposal_month, predicted_client,
       count(DISTINCT proposer_index) AS total_validators, TIMESTAMPTZ '2022-11-15 00:00:00+00' AS last_updated
FROM ${first_proposal_per_validator}
WHERE slot_time >= TIMESTAMPTZ '2022-05-01 00:00:00+00'
GROUP BY ALL
