WITH stored AS (
    SELECT * FROM block_proposals
    QUALIFY row_number() OVER (
        PARTITION BY proposer_index, slot ORDER BY last_updated DESC, predicted_client NULLS LAST
    ) = 1
), fed AS (
    SELECT * FROM ${delivered_blocks}
    QUALIFY row_number() OVER (
        PARTITION BY proposer_index, slot ORDER BY run_at DESC, response_id DESC, position DESC
    ) = 1
)
SELECT proposer_index, slot, if(run_at IS NULL, stored.predicted_client, fed.predicted_client) AS predicted_client,
       CASE
           WHEN last_updated IS NULL THEN 'inserted'
           WHEN run_at IS NOT NULL AND stored.predicted_client IS DISTINCT FROM fed.predicted_client THEN 'updated'
           ELSE 'kept'
       END AS action
FROM stored FULL JOIN fed USING (proposer_index, slot)
WHERE proposer_index IS NOT NULL AND slot IS NOT NULL
