SELECT report, row_count, coalesce(total, 0)::DECIMAL(38, 0) AS control_total FROM (
    SELECT 'client_diversity_by_month', count(*), sum(list_sum([blocks, clients]))
    FROM ${client_diversity_by_month}
    UNION ALL
    SELECT 'rolling_client_share', count(*), sum(list_sum([blocks_30d]))
    FROM ${rolling_client_share}
    UNION ALL
    SELECT 'client_switches', count(*), sum(list_sum([switches, validators]))
    FROM ${client_switches}
    UNION ALL
    SELECT 'validator_client_history', count(*),
           sum(list_sum([validator_index, first_slot, last_slot, valid_until_slot, blocks]))
    FROM ${validator_client_history}
    UNION ALL
    SELECT 'apr_by_client', count(*), sum(list_sum([validators]))
    FROM ${apr_by_client}
    UNION ALL
    SELECT 'underperforming_validators', count(*), sum(list_sum([validator_index, reward, threshold]))
    FROM ${underperforming_validators}
    UNION ALL
    SELECT 'active_validators_daily', count(*), sum(list_sum([activated, exited, active, eth_staked]))
    FROM ${active_validators_daily}
    UNION ALL
    SELECT 'activation_wait', count(*), sum(list_sum([funded, activated, median_wait_seconds, max_wait_seconds]))
    FROM ${activation_wait}
    UNION ALL
    SELECT 'validator_owners', count(*), sum(list_sum([validatorindex, first_block, deposit_rows]))
    FROM ${validator_owners}
    UNION ALL
    SELECT 'apr_by_entity', count(*), sum(list_sum([validators]))
    FROM ${apr_by_entity}
    UNION ALL
    SELECT 'entity_client_diversity', count(*), sum(list_sum([validators, clients]))
    FROM ${entity_client_diversity}
    UNION ALL
    SELECT 'entity_proposals_by_month', count(*), sum(list_sum([blocks, proposers]))
    FROM ${entity_proposals_by_month}
    UNION ALL
    SELECT 'validator_health_by_entity', count(*), sum(list_sum([validators, slashed_validators]))
    FROM ${validator_health_by_entity}
    UNION ALL
    SELECT 'staking_concentration', count(*), sum(list_sum([position, validators]))
    FROM ${staking_concentration}
    UNION ALL
    SELECT 'weekly_signups', count(*),
           sum(list_sum([new_validators, new_depositors, total_validators, total_depositors]))
    FROM ${weekly_signups}
    UNION ALL
    SELECT 'top_depositors', count(*), sum(list_sum([position, validators]))
    FROM ${top_depositors}
    UNION ALL
    SELECT 'depositor_clusters', count(*), sum(list_sum([cluster_size]))
    FROM ${depositor_clusters}
    UNION ALL
    SELECT 'spread_depositor_labels', count(*), sum(list_sum([hops]))
    FROM ${spread_depositor_labels}
    UNION ALL
    SELECT 'slot_gaps', count(*), sum(list_sum([first_missing, last_missing, missing]))
    FROM ${slot_gaps}
    UNION ALL
    SELECT 'validator_index_gaps', count(*), sum(list_sum([first_missing, last_missing, missing]))
    FROM ${validator_index_gaps}
    UNION ALL
    SELECT 'unique_key_violations', count(*), sum(list_sum([validator_index, slot, row_count]))
    FROM ${unique_key_violations}
    UNION ALL
    SELECT 'join_coverage', count(*), sum(list_sum([left_rows, null_keys, unmatched, multiplied, joined_rows]))
    FROM ${join_coverage}
    UNION ALL
    SELECT 'reconcile_depositor_totals', count(*), sum(list_sum([]))
    FROM ${reconcile_depositor_totals}
) AS totals(report, row_count, total)
