SELECT date_trunc('week', make_timestamp(epoch_us(block_time)))::DATE AS week,
       coalesce(label, 'Unknown') AS staking_entity, count(*) AS deposit_rows, 32 * count(*) AS eth_deposited
FROM ${normalize_deposits} LEFT JOIN ${primary_labels} USING (depositor)
WHERE block_time IS NOT NULL
GROUP BY ALL
