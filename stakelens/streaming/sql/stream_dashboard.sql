-- The inner names hide the input tables, so the dashboard's statements read the live ones.
WITH live_blocks AS (
    SELECT proposer_index, slot, predicted_client FROM block_proposals
    UNION SELECT proposer_index, slot, predicted_client FROM ${delivered_blocks}
), live_info AS (
    FROM validator_info UNION SELECT * EXCLUDE (response_id, position) FROM ${read_validator_info}
), live_performance AS (
    FROM validator_performance UNION SELECT * EXCLUDE (response_id, position) FROM ${read_validator_performance}
), live_deposits AS (
    FROM deposits
    UNION SELECT * EXCLUDE (feed, response_id, run_at, position) FROM ${delivered_deposits} WHERE feed = 'deposits'
)
SELECT * FROM (
    WITH block_proposals AS (FROM live_blocks),
         validator_info AS (FROM live_info),
         validator_performance AS (FROM live_performance),
         deposits AS (FROM live_deposits)
    SELECT 'ui_proposals_by_client' AS table_name, proposal_month AS month, NULL::VARCHAR AS entity,
           predicted_client AS client, NULL::BIGINT AS validator, total_proposals::DOUBLE AS value
    FROM ${ui_proposals_by_client}
    UNION ALL
    SELECT 'ui_validator_first_proposals', first_proposal_month, NULL, predicted_client, NULL, total_validators
    FROM ${ui_validator_first_proposals}
    UNION ALL
    SELECT 'ui_client_performance', NULL, NULL, client, validator, apr FROM ${ui_client_performance}
    UNION ALL
    SELECT 'ui_depositor_performance', NULL, depositor_label, NULL, NULL, apr FROM ${ui_depositor_performance}
    UNION ALL
    SELECT 'ui_staking_client_distribution', NULL, staking_entity, client, NULL, tot_validators
    FROM ${ui_staking_client_distribution}
)
