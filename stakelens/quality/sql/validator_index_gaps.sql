SELECT table_name,
       lag(validatorindex, 1, -1) OVER (PARTITION BY table_name ORDER BY validatorindex) + 1 AS first_missing,
       validatorindex - 1 AS last_missing,
       validatorindex - first_missing AS missing
FROM (
    SELECT 'validator_info' AS table_name, validatorindex FROM validator_info
    UNION
    SELECT 'validator_performance', validatorindex FROM validator_performance
)
WHERE validatorindex >= 0
QUALIFY missing > 0
