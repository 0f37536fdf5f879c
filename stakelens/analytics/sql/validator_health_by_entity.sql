WITH latest AS (
    SELECT validatorindex, status, balance, bool_or(slashed) OVER (PARTITION BY validatorindex) AS ever_slashed
    FROM validator_info
    QUALIFY row_number() OVER (
        PARTITION BY validatorindex
        ORDER BY lastattestationslot DESC NULLS LAST, balance DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
)
SELECT staking_entity, status, count(*) AS validators, count(*) FILTER (ever_slashed) AS slashed_validators,
       (sum(balance)::DECIMAL(28, 0) * 0.000000001)::DECIMAL(38, 9) AS balance_eth
FROM ${validator_owners} JOIN latest USING (validatorindex)
GROUP BY ALL
