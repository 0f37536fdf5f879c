WITH delivered AS ${delivered_blocks},
runs AS (
    SELECT run_at, count(*) - count(items) AS bad_responses FROM ${response_lists} WHERE feed = 'blocks' GROUP BY run_at
), cursors AS (
    SELECT *, greatest(
        (SELECT coalesce(max(slot), -1) FROM block_proposals),
        (SELECT max(slot) FROM delivered WHERE delivered.run_at < runs.run_at)
    ) AS cursor_before
    FROM runs
)
SELECT run_at, cursor_before, bad_responses,
       count(*) FILTER (slot > cursor_before) AS rows_appended,
       count(response_id) FILTER (slot IS NULL OR slot <= cursor_before) AS rows_dropped,
       greatest(max(slot), cursor_before) AS cursor_after
FROM cursors LEFT JOIN delivered USING (run_at)
GROUP BY run_at, cursor_before, bad_responses
