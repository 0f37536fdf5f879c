SELECT strftime(slot_date, '%Y-%m-01') AS proposal_month, predicted_client,
       sum(total_proposals)::BIGINT AS total_proposals, TIMESTAMPTZ '2022-11-15 00:00:00+00' AS last_updated
FROM ${daily_proposals}
WHERE slot_date >= DATE '2022-05-01'
GROUP BY ALL
