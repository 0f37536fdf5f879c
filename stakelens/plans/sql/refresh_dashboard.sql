-- The inner names hide the input tables, so the dashboard's statements read the loaded ones.
WITH loaded_blocks AS (FROM block_proposals UNION ALL FROM ${load_blocks}),
     loaded_info AS (FROM validator_info UNION ALL FROM ${load_validator_info}),
     loaded_performance AS (FROM validator_performance UNION ALL FROM ${load_validator_performance}),
     loaded_deposits AS (FROM deposits UNION ALL SELECT * EXCLUDE (feed) FROM ${load_deposits} WHERE feed = 'deposits'),
     loaded_lookups AS (FROM client_lookups UNION ALL FROM ${fill_client_cache}),
     loaded_labels AS ${replaced_depositor_labels},
     loaded_amounts AS ${replace_depositor_info},
     loaded_figures AS ${replaced_staking_figures}
SELECT * FROM (
    WITH block_proposals AS (FROM loaded_blocks),
         validator_info AS (FROM loaded_info),
         validator_performance AS (FROM loaded_performance),
         deposits AS (FROM loaded_deposits),
         client_lookups AS (FROM loaded_lookups),
         depositor_labels AS (FROM loaded_labels),
         depositor_info AS (FROM loaded_amounts),
         staking_figures AS (FROM loaded_figures)
    SELECT * FROM ${dashboard_totals}
)
