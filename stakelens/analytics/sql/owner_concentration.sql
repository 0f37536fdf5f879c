WITH names AS (
    SELECT depositor, coalesce(label, min(label) OVER (PARTITION BY cluster_id), cluster_id) AS staker
    FROM ${depositor_clusters} LEFT JOIN ${primary_labels} USING (depositor)
), stakers AS (
    SELECT staker, count(*) AS validators FROM ${key_owners} JOIN names USING (depositor) GROUP BY staker
)
SELECT staker, row_number() OVER ranking AS position, validators, validators / sum(validators) OVER () AS share,
       sum(validators) OVER ranking / sum(validators) OVER () AS cumulative_share,
       3 * (sum(validators) OVER ranking - validators) <= sum(validators) OVER () AS in_blocking_set
FROM stakers
WINDOW ranking AS (ORDER BY validators DESC, staker)
