"""Deduplicate validators and resolve their owner, staking entity and reward."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.operators.joins import lookup_join
from stakelens.sources.schemas import VALIDATOR_INFO
from stakelens.staging.deposits import get_pubkey_owners, with_staking_entity


def deduplicate_records(validator_info: DataFrame) -> DataFrame:
    """Drop exact duplicate records, keeping all distinct snapshots of each validator."""
    return validator_info.select(VALIDATOR_INFO.names).distinct()


def get_monthly_rewards(performance: DataFrame) -> DataFrame:
    """Return the maximum 31-day ``reward`` in gwei for each ``validatorindex`` that has one."""
    valid_performance = performance.filter(
        F.col("validatorindex").isNotNull() & F.col("performance31d").isNotNull()
    )
    return valid_performance.groupBy("validatorindex").agg(
        F.max("performance31d").alias("reward")
    )


def get_validators_with_owners(
    validator_info: DataFrame,
    deposits: DataFrame,
    labels: DataFrame,
    *,
    hot_keys: bool = True,
    **extra_aggs: Column
) -> DataFrame:
    """Return one row per validator, with its key's first depositor and that depositor's staking entity.

    ``deposits`` must be normalized. ``extra_aggs`` adds aggregates over each validator's records.

    With ``hot_keys``, partitions skewed by shared or null public keys can be split across tasks, at
    the cost of shuffling all key owners a second time. The result is the same either way.
    """
    validators = (
        validator_info.filter(F.col("validatorindex").isNotNull())
        .groupBy("validatorindex")
        .agg(
            F.min("pubkey").alias("pubkey"),
            *[column.alias(name) for name, column in extra_aggs.items()]
        )
    )
    owners = get_pubkey_owners(deposits)
    joined_df = (
        lookup_join(validators, owners, "pubkey")
        if hot_keys
        else validators.join(owners, "pubkey", "left")
    )
    return with_staking_entity(joined_df.fillna({"deposit_rows": 0}), labels).select(
        "validatorindex",
        "pubkey",
        "depositor",
        "first_block",
        "staking_entity",
        "deposit_rows",
        *extra_aggs
    )
