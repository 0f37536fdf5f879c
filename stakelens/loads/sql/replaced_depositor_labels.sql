SELECT texts['depositor'] AS depositor, texts['label'] AS label, texts['depositor_type'] AS depositor_type
FROM ${complete_results}
WHERE feed = 'depositor_labels'
UNION ALL
SELECT * FROM depositor_labels WHERE 'depositor_labels' NOT IN (SELECT feed FROM ${latest_complete_runs})
