-- Per feed, the newest run in which every response has its list of rows.
SELECT feed, max(run_at) AS run_at
FROM (SELECT feed, run_at FROM ${response_lists} GROUP BY ALL HAVING count(items) = count(*))
GROUP BY feed
