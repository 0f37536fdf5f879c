-- Each response with the JSON values in its feed's list of rows; null if it has no such list.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM feed_responses
)
SELECT response_id, feed, run_at, body, doc,
       CASE
           WHEN feed = 'blocks' THEN
               CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END
           WHEN feed IN ('validator_info', 'validator_performance') THEN
               CASE json_type(doc, '$.data')
                   WHEN 'ARRAY' THEN json_extract(doc, '$.data[*]')
                   WHEN 'OBJECT' THEN [json_extract(doc, '$.data')]
               END
           WHEN (doc ->> '$.state') = 'QUERY_STATE_COMPLETED' AND json_type(doc, '$.result.rows') = 'ARRAY' THEN
               json_extract(doc, '$.result.rows[*]')
       END AS items
FROM parsed
