SELECT lag(slot) OVER (ORDER BY slot) + 1 AS first_missing, slot - 1 AS last_missing, slot - first_missing AS missing,
       to_timestamp(1606824023 + 12 * first_missing) AS started_at
FROM block_proposals
WHERE slot IS NOT NULL
QUALIFY missing >= 300
