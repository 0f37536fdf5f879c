WITH normal AS ${normalize_deposits},
left_keys(link, key) AS (
    SELECT 'deposit_validator', validator FROM normal
    UNION ALL SELECT 'deposit_label', depositor FROM normal
    UNION ALL SELECT 'info_label', depositor FROM depositor_info
    UNION ALL SELECT 'validator_performance', validatorindex::VARCHAR FROM validator_info
    UNION ALL SELECT 'proposer_validator', proposer_index::VARCHAR FROM block_proposals
), right_keys(link, key) AS (
    SELECT 'deposit_validator', pubkey FROM validator_info
    UNION ALL SELECT unnest(['deposit_label', 'info_label']), depositor FROM depositor_labels
    UNION ALL SELECT 'validator_performance', validatorindex::VARCHAR FROM validator_performance
    UNION ALL SELECT 'proposer_validator', validatorindex::VARCHAR FROM validator_info
), probed AS (
    SELECT *, (SELECT count(*) FROM right_keys r WHERE r.link = l.link AND r.key = l.key) AS partners FROM left_keys l
), links(link) AS (
    VALUES ('deposit_validator'), ('deposit_label'), ('info_label'), ('validator_performance'), ('proposer_validator')
)
SELECT link, count(partners) AS left_rows, count(partners) - count(key) AS null_keys,
       count(key) FILTER (partners = 0) AS unmatched, count(key) FILTER (partners > 1) AS multiplied,
       coalesce(sum(partners), 0)::BIGINT AS joined_rows
FROM links LEFT JOIN probed USING (link)
GROUP BY link
