SELECT * EXCLUDE (feed, run_at) FROM ${delivered_deposits} WHERE feed = 'deposits'
