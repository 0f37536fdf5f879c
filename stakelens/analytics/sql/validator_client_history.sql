WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY validator_index ORDER BY slot)
              - row_number() OVER (PARTITION BY validator_index, client ORDER BY slot) AS island
    FROM ${distinct_blocks}
)
SELECT validator_index, min(slot) AS first_slot, max(slot) AS last_slot,
       lead(min(slot)) OVER (PARTITION BY validator_index ORDER BY min(slot)) AS valid_until_slot,
       client, count(*) AS blocks
FROM islands
GROUP BY validator_index, client, island
