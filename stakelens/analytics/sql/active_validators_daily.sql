WITH starts AS (
    SELECT validatorindex,
           if(activationepoch >= 0, 1606824023 + 384 * activationepoch::HUGEINT, NULL) AS activation,
           if(exitepoch >= 0, 1606824023 + 384 * exitepoch::HUGEINT, NULL) AS exit
    FROM validator_info
    WHERE validatorindex IS NOT NULL
), validators AS (
    SELECT DATE '1970-01-01' + (min(activation) FILTER (activation < 1668470400) // 86400)::INTEGER AS first_day,
           DATE '1970-01-01' + (min(exit) FILTER (exit < 1668470400) // 86400)::INTEGER AS last_day
    FROM starts
    GROUP BY validatorindex
    HAVING first_day IS NOT NULL
), days AS (
    SELECT day,
           (SELECT count(*) FROM validators WHERE first_day = day) AS activated,
           (SELECT count(last_day) FROM validators WHERE greatest(first_day, last_day) = day) AS exited
    FROM (SELECT unnest(range(DATE '2020-12-01', DATE '2022-11-15', INTERVAL 1 DAY))::DATE AS day)
)
SELECT *, sum(activated - exited) OVER (ORDER BY day)::BIGINT AS active, active * 32 AS eth_staked FROM days
