WITH stored AS (
    SELECT 'validator_info' AS table_name, count(DISTINCT validatorindex) AS known, max(validatorindex) AS highest
    FROM validator_info
    UNION ALL
    SELECT 'validator_performance', count(DISTINCT validatorindex), max(validatorindex) FROM validator_performance
), backlogs AS (
    SELECT *, (SELECT count(DISTINCT substr(validator, 3)) FROM deposits) - known AS backlog FROM stored
), pages AS (
    SELECT table_name, coalesce(highest + 1, 0) + unnest(range(0, backlog, 100)) AS first_index FROM backlogs
)
SELECT *, first_index + 99 AS last_index, array_to_string(range(first_index, first_index + 100), '%2C') AS request
FROM pages
