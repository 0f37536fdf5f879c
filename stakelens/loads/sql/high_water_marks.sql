SELECT table_name, high_water, coalesce(high_water + 1, first_value) AS next_value
FROM (
    VALUES ('block_proposals', (SELECT max(slot) FROM block_proposals), 0),
           ('validator_info', (SELECT max(validatorindex) FROM validator_info), 0),
           ('validator_performance', (SELECT max(validatorindex) FROM validator_performance), 0),
           ('deposits', (SELECT max(block_number) FROM deposits), 11052985),
           ('peers', (SELECT max(last_updated) FROM peers WHERE is_connectable), 1)
) marks(table_name, high_water, first_value)
