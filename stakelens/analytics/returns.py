"""Validator rewards and annualised returns.

Callers that have already materialised ``current_clients`` or :func:`compute_reward_quartiles` can pass
the results as ``current_clients_df`` or ``quartiles`` to avoid recomputing them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.chain import annualise_return
from stakelens.operators.joins import lookup_join
from stakelens.operators.quantiles import QUARTILES, summarize_distribution
from stakelens.sources.folders import snapshot
from stakelens.staging.blocks import current_clients
from stakelens.staging.validators import get_monthly_rewards

# A reward this many interquartile ranges below the first quartile is an extreme outlier.
OUTLIER_IQR_MULTIPLIER = 3


def client_rewards(
    proposals: DataFrame,
    performance: DataFrame,
    current_clients_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per validator that has both a current ``client`` and a 31-day ``reward``."""
    rewards = get_monthly_rewards(performance).withColumnRenamed(
        "validatorindex", "validator_index"
    )
    current_clients_df = current_clients_df or current_clients(proposals)
    return current_clients_df.join(rewards, "validator_index").select(
        "validator_index", "client", "reward"
    )


def get_entity_rewards(owners: DataFrame, performance: DataFrame) -> DataFrame:
    """Return the ``staking_entity`` and 31-day ``reward`` of each validator with an owner and a reward."""
    return owners.join(get_monthly_rewards(performance), "validatorindex").select(
        "staking_entity", "reward"
    )


def compute_reward_quartiles(rewards: DataFrame, group_col: str) -> DataFrame:
    """Summarise each group's reward distribution in gwei, including exact quartiles."""
    return summarize_distribution(rewards, group_col, "reward", QUARTILES)


def compute_return_distribution(
    rewards: DataFrame, group_col: str, quartiles: DataFrame | None = None
) -> DataFrame:
    """Compute each group's validator count and the mean, min, max and exact quartiles of its APR."""
    apr_columns = [
        annualise_return(F.col(name)).alias(f"{name}_apr")
        for name in ("mean", "min", *QUARTILES, "max")
    ]
    quartiles = quartiles or compute_reward_quartiles(rewards, group_col)
    return quartiles.select(group_col, F.col("rows").alias("validators"), *apr_columns)


def find_underperformers(
    rewards: DataFrame, quartiles: DataFrame | None = None
) -> DataFrame:
    """Return the :func:`client_rewards` rows whose reward is below their client's outlier ``threshold``."""
    if quartiles is None:
        rewards = snapshot(rewards).rows
        quartiles = compute_reward_quartiles(rewards, "client")
    q1, q3 = F.col("q1"), F.col("q3")
    thresholds = quartiles.select(
        "client", (q1 - OUTLIER_IQR_MULTIPLIER * (q3 - q1)).alias("threshold")
    )
    with_thresholds = lookup_join(rewards, thresholds, "client", "inner")
    return with_thresholds.filter(F.col("reward") < F.col("threshold")).select(
        *rewards.columns, "threshold"
    )


def compute_entity_returns(owners: DataFrame, performance: DataFrame) -> DataFrame:
    """Compute the mean and quartiles of each staking entity's APR."""
    return compute_return_distribution(
        get_entity_rewards(owners, performance), "staking_entity"
    ).drop("min_apr", "max_apr")
