WITH funded AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(block_time)))::DATE AS month, depositor,
           count(DISTINCT validator) AS validators
    FROM ${normalize_deposits}
    WHERE block_time IS NOT NULL AND depositor IS NOT NULL AND validator IS NOT NULL
    GROUP BY ALL
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY validators DESC, depositor)::INTEGER AS position,
       depositor, label, validators
FROM funded LEFT JOIN ${primary_labels} USING (depositor)
QUALIFY position <= 10
