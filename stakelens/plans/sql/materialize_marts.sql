SELECT table_name, row_count FROM ${dashboard_totals}
UNION ALL SELECT 'normalize_deposits', count(*) FROM ${normalize_deposits}
UNION ALL SELECT 'distinct_validator_info', count(*) FROM ${distinct_validator_info}
UNION ALL SELECT 'latest_client_per_validator', count(*) FROM ${latest_client_per_validator}
UNION ALL SELECT 'latest_client_per_proposer', count(*) FROM ${latest_client_per_validator}
