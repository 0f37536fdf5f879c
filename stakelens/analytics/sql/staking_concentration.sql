WITH stakers AS (
    SELECT coalesce(label, depositor) AS staker, count(*) AS validators
    FROM ${key_owners} LEFT JOIN ${primary_labels} USING (depositor)
    GROUP BY ALL
)
SELECT staker, row_number() OVER ranking AS position, validators, validators / sum(validators) OVER () AS share,
       sum(validators) OVER ranking / sum(validators) OVER () AS cumulative_share,
       3 * (sum(validators) OVER ranking - validators) <= sum(validators) OVER () AS in_blocking_set
FROM stakers
WINDOW ranking AS (ORDER BY validators DESC, staker)
