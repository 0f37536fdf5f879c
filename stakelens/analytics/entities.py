"""Client diversity, block production, validator health and stake share per staking entity.

``owners`` has one row per validator, as returned by ``staging.validators.get_validators_with_owners``.
Deposits must already be normalised.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.chain import gwei_to_eth, slot_date
from stakelens.functions.utc import to_utc_date, truncate_to_month
from stakelens.operators.ranking import compute_concentration, with_global_rank
from stakelens.staging.blocks import current_clients
from stakelens.staging.deposits import UNKNOWN_ENTITY, get_pubkey_owners, with_label
from stakelens.staging.validators import get_validators_with_owners

TOP_DEPOSITORS = 10


def compute_client_concentration(
    owners: DataFrame, proposals: DataFrame, latest_clients: DataFrame | None = None
) -> DataFrame:
    """Compute the concentration of each entity's validators across their current consensus clients.

    If ``latest_clients`` is provided, ``proposals`` is not read.
    """
    clients = (latest_clients or current_clients(proposals)).withColumnRenamed(
        "validator_index", "validatorindex"
    )
    return compute_concentration(
        owners.join(clients, "validatorindex"), "staking_entity", "client"
    ).select(
        "staking_entity",
        F.col("total").alias("validators"),
        F.col("members").alias("clients"),
        F.col("top").alias("top_client"),
        "top_share",
        "concentration",
    )


def aggregate_monthly_proposals(owners: DataFrame, proposals: DataFrame) -> DataFrame:
    """Compute each entity's monthly block count, distinct proposer count and share of all blocks."""
    blocks = (
        proposals.select(F.col("proposer_index").alias("validatorindex"), "slot")
        .dropna()
        .distinct()
    )
    blocks_per_proposer = blocks.groupBy(
        "validatorindex", truncate_to_month(slot_date(F.col("slot"))).alias("month")
    ).count()
    # Each month's window partition has one row per named entity, not per address.
    return (
        blocks_per_proposer.join(owners, "validatorindex", "left")
        .groupBy(
            "month",
            F.coalesce("staking_entity", F.lit(UNKNOWN_ENTITY)).alias("staking_entity"),
        )
        .agg(F.sum("count").alias("blocks"), F.count("*").alias("proposers"))
        .withColumn(
            "share", F.col("blocks") / F.sum("blocks").over(Window.partitionBy("month"))
        )
    )


def summarise_validator_health(
    validator_info: DataFrame,
    deposits: DataFrame,
    labels: DataFrame,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Aggregate validator counts, slashings and balances per entity and status.

    Status and balance come from each validator's record with the latest attestation slot.
    If ``owners`` is provided, ``deposits`` and ``labels`` are not read.
    """
    state_aggs = {
        "latest": F.max(F.struct("lastattestationslot", "balance", "status")),
        "slashed": F.bool_or("slashed"),
    }
    if owners is None:
        validators = get_validators_with_owners(
            validator_info, deposits, labels, **state_aggs
        )
    else:
        states = validator_info.groupBy("validatorindex").agg(
            *[column.alias(name) for name, column in state_aggs.items()]
        )
        validators = states.join(owners, "validatorindex")
    return validators.groupBy(
        "staking_entity", F.col("latest.status").alias("status")
    ).agg(
        F.count("*").alias("validators"),
        F.count_if("slashed").alias("slashed_validators"),
        gwei_to_eth(F.sum(F.col("latest.balance").cast("decimal(19,0)"))).alias(
            "balance_eth"
        ),
    )


def rank_stakers(deposits: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank all stakers (labelled entities and unlabelled addresses) by the number of validator keys they own.

    ``in_blocking_set`` flags the smallest set of stakers that together hold more than a third of the
    keys, which is enough to prevent the chain from finalising.
    """
    keys_per_depositor = (
        get_pubkey_owners(deposits)
        .filter(F.col("depositor").isNotNull())
        .groupBy("depositor")
        .count()
    )
    by_staker = with_label(keys_per_depositor, labels).groupBy(
        F.coalesce("label", "depositor").alias("staker")
    )
    validator_count = F.col("validators")
    cumulative = F.col("cumulative")
    total = F.col("total")
    order_by = [validator_count.desc(), F.col("staker")]
    return with_global_rank(
        by_staker.agg(F.sum("count").alias("validators")), order_by, "validators"
    ).select(
        "staker",
        "position",
        "validators",
        (validator_count / total).alias("share"),
        (cumulative / total).alias("cumulative_share"),
        ((cumulative - validator_count) * 3 <= total).alias("in_blocking_set"),
    )


def get_monthly_top_depositors(
    deposits: DataFrame, labels: DataFrame, top: int = TOP_DEPOSITORS
) -> DataFrame:
    """Return each month's ``top`` depositors by the number of distinct validator keys funded that month."""
    funded_key_counts = (
        deposits.dropna(subset=["block_time", "depositor", "validator"])
        .groupBy(
            truncate_to_month(to_utc_date(F.col("block_time"))).alias("month"),
            "depositor",
        )
        .agg(F.count_distinct("validator").alias("validators"))
    )
    # Spark applies the limit in every partition before the shuffle, so each month's task receives few rows.
    position = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("validators"), "depositor")
    )
    top_depositors = funded_key_counts.withColumn("position", position).filter(
        F.col("position") <= top
    )
    return with_label(top_depositors, labels).select(
        "month", "position", "depositor", "label", "validators"
    )
