SELECT * EXCLUDE (response_id, run_at, position) FROM ${delivered_deposits}
WHERE block_number > coalesce(if(feed = 'deposits', (SELECT max(block_number) FROM deposits), NULL), 11052984)
