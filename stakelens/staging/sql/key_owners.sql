SELECT validator AS pubkey, depositor, block_number AS first_block
FROM ${normalize_deposits}
WHERE validator IS NOT NULL AND depositor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY validator ORDER BY block_number NULLS LAST, depositor) = 1
