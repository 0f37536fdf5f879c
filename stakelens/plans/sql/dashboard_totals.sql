SELECT 'ui_client_info' AS table_name, count(*) AS row_count, sum(total_nodes)::DOUBLE AS control_total
FROM ${ui_client_info}
UNION ALL SELECT 'ui_consensus_hosting_info', count(*), sum(total_nodes) FROM ${ui_consensus_hosting_info}
UNION ALL SELECT 'ui_validator_first_proposals', count(*), sum(total_validators) FROM ${ui_validator_first_proposals}
UNION ALL SELECT 'ui_proposals_by_client', count(*), sum(total_proposals) FROM ${ui_proposals_by_client}
UNION ALL SELECT 'ui_client_performance', count(*), fsum(apr) FROM ${ui_client_performance}
UNION ALL SELECT 'ui_depositor_staking', count(*), sum(total_eth_deposited) FROM ${ui_depositor_staking}
UNION ALL SELECT 'ui_depositor_performance', count(*), fsum(apr) FROM ${ui_depositor_performance}
UNION ALL SELECT 'ui_staking_overview', count(*), sum(eth_deposited) FROM ${ui_staking_overview}
UNION ALL SELECT 'ui_staking_client_distribution', count(*), sum(tot_validators) FROM ${ui_staking_client_distribution}
