-- The rows of each feed's newest complete run.
SELECT * FROM ${delivered_objects} SEMI JOIN ${latest_complete_runs} USING (feed, run_at)
