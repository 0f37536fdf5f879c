SELECT response_id, position,
       TRY_CAST(integers['validatorindex'] AS BIGINT) AS validatorindex,
       TRY_CAST(integers['performance1d'] AS BIGINT) AS performance1d,
       TRY_CAST(integers['performance7d'] AS BIGINT) AS performance7d,
       TRY_CAST(integers['performance31d'] AS BIGINT) AS performance31d
FROM ${delivered_objects}
WHERE feed = 'validator_performance'
