-- Replays the runs one after the other.
WITH RECURSIVE exports AS (
    SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS run, count(*) AS documents,
           count(*) FILTER (is_connectable) AS connectable, max(last_updated) FILTER (is_connectable) AS newest
    FROM peers
    GROUP BY exported_at
), cursors AS (
    SELECT 1::BIGINT AS run, 0::BIGINT AS cursor_before
    UNION ALL
    SELECT run + 1, if(newest > cursor_before, newest, 0) FROM cursors JOIN exports USING (run)
)
SELECT exported_at, cursor_before, documents, connectable,
       count(*) FILTER (is_connectable AND last_updated > cursor_before) AS loaded
FROM exports JOIN cursors USING (run) JOIN peers USING (exported_at)
GROUP BY ALL
