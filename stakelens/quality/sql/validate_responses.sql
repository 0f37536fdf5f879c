SELECT response_id, feed,
       CASE
           WHEN feed NOT IN ('blocks', 'validator_info', 'validator_performance', 'deposits', 'deposits_v2',
                             'depositor_labels', 'depositor_info', 'weekly_signups') THEN 'unknown_feed'
           WHEN coalesce(body, '') = '' THEN 'no_body'
           WHEN doc IS NULL THEN 'malformed'
           WHEN items IS NULL THEN 'rejected'
           ELSE 'ok'
       END AS verdict,
       if(verdict = 'ok', len([item FOR item IN items IF json_type(item) = 'OBJECT']), NULL) AS row_count
FROM ${response_lists}
