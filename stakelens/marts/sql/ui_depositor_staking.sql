SELECT coalesce(label, 'Others') AS depositor_label, min(depositor_type) AS depositor_type,
       sum(eth_deposited) AS total_eth_deposited, sum(eth_deposited_last_30days) AS eth_deposited_last_30days
FROM depositor_info LEFT JOIN depositor_labels USING (depositor)
GROUP BY label
