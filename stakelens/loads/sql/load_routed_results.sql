WITH routes(feed, mode, rows_before) AS (
    VALUES ('deposits', 'append', (SELECT count(*) FROM deposits)),
           ('deposits_v2', 'append', 0),
           ('depositor_labels', 'replace', (SELECT count(*) FROM depositor_labels)),
           ('depositor_info', 'replace', (SELECT count(*) FROM depositor_info)),
           ('weekly_signups', 'replace', (SELECT count(*) FROM staking_figures WHERE series = 'weekly_validators'))
), written AS (
    SELECT feed, 'append' AS mode, count(*) AS n FROM ${load_deposits} GROUP BY feed
    UNION ALL
    SELECT feed, 'replace', count(position)
    FROM ${latest_complete_runs} LEFT JOIN ${delivered_objects} USING (feed, run_at)
    GROUP BY feed
)
SELECT feed, mode, rows_before, coalesce(n, 0) AS rows_written,
       coalesce(if(mode = 'append', rows_before + n, n), rows_before) AS rows_after
FROM routes LEFT JOIN written USING (feed, mode)
