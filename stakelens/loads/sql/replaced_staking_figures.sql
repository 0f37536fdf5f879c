SELECT 'weekly_validators' AS series, TRY_CAST(texts['first_deposit_week'] AS TIMESTAMPTZ) AS week,
       TRY_CAST(integers['validator_count'] AS BIGINT) AS figure
FROM ${complete_results}
WHERE feed = 'weekly_signups'
UNION ALL
SELECT * FROM staking_figures
WHERE series <> 'weekly_validators' OR 'weekly_signups' NOT IN (SELECT feed FROM ${latest_complete_runs})
