WITH sums AS (
    SELECT series,
           coalesce(sum(figure) FILTER (week >= TIMESTAMPTZ '2022-10-15 00:00:00+00'), 0) AS recent,
           nullif(sum(figure) FILTER (week < TIMESTAMPTZ '2022-10-15 00:00:00+00'), 0) AS earlier
    FROM staking_figures
    GROUP BY series
), growth AS (
    SELECT series,
           sign(recent * earlier) * ((abs(recent) * 20000 + abs(earlier)) // (2 * abs(earlier))) / 10000 AS ratio
    FROM sums
)
SELECT v.figure AS num_validators, d.figure AS total_depositors, v.figure * 32 AS eth_deposited,
       (SELECT ratio FROM growth WHERE series = 'weekly_depositors') AS depositor_change,
       (SELECT ratio FROM growth WHERE series = 'weekly_validators') AS validator_change,
       TIMESTAMPTZ '2022-11-15 00:00:00+00' AS last_updated
FROM staking_figures v JOIN staking_figures d ON v.series = 'total_validators' AND d.series = 'total_depositors'
