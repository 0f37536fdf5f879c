SELECT feed, response_id, run_at, position,
       TRY_CAST(integers['block_number'] AS BIGINT) AS block_number,
       TRY_CAST(texts['block_time'] AS TIMESTAMPTZ) AS block_time,
       texts['depositor'] AS depositor,
       texts['validator'] AS validator,
       texts['withdrawal_credential'] AS withdrawal_credential
FROM ${delivered_objects}
WHERE feed IN ('deposits', 'deposits_v2')
