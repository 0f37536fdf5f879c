SELECT validatorindex, performance1d, performance7d, performance31d,
       coalesce(validatorindex < (SELECT max(validatorindex) FROM validator_performance), false) AS fills_gap
FROM ${read_validator_performance}
JOIN feed_responses USING (response_id)
ANTI JOIN validator_performance USING (validatorindex)
WHERE validatorindex IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY validatorindex ORDER BY run_at, response_id, position) = 1
