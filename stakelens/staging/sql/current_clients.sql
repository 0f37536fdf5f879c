SELECT validator_index, slot, client FROM ${distinct_blocks}
QUALIFY slot = max(slot) OVER (PARTITION BY validator_index)
