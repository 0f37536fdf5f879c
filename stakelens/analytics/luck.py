"""Actual versus expected block proposals, to separate an entity's size from its luck or missed duties.

Each block adds 1/n expected blocks to each of the n validators active at the time. To avoid joining
every block to every active validator, the per-validator expectation is computed as a cumulative sum
over epochs. A validator's expected count is the difference in that sum across its active range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.analytics.growth import MAX_VALID_EPOCH
from stakelens.functions.chain import SLOTS_PER_EPOCH
from stakelens.operators.joins import count_occurrences, is_skewed
from stakelens.operators.ranking import global_time_window
from stakelens.sources.folders import snapshot
from stakelens.staging.validators import get_validators_with_owners

_FAR_FUTURE_EPOCH = MAX_VALID_EPOCH + 1
_ALL_EPOCHS = -1


def get_active_epoch_ranges(
    validator_info: DataFrame, deposits: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the entity and active epoch range ``[start, stop)`` of each validator that was ever active."""

    def min_valid_epoch(epoch_col: str) -> Column:
        return F.min(
            F.when(
                F.col(epoch_col).between(0, MAX_VALID_EPOCH),
                F.col(epoch_col).try_cast("long"),
            )
        )

    bounds = {
        "start": min_valid_epoch("activationepoch"),
        "stop": F.coalesce(min_valid_epoch("exitepoch"), F.lit(_FAR_FUTURE_EPOCH)),
    }
    has_hot_keys = is_skewed(validator_info, "pubkey", "validatorindex")
    validators = get_validators_with_owners(
        validator_info, deposits, labels, hot_keys=has_hot_keys, **bounds
    )
    return validators.filter(F.col("start") < F.col("stop")).select(
        "validatorindex", "staking_entity", *bounds
    )


def _count_active_proposer_blocks(
    proposals: DataFrame, active_ranges: DataFrame
) -> DataFrame:
    """Count distinct blocks from active proposers per epoch, and per entity in rows with epoch ``_ALL_EPOCHS``."""
    blocks = (
        proposals.select(F.col("proposer_index").alias("validatorindex"), "slot")
        .dropna()
        .distinct()
    )
    # The validator set never changes after MAX_VALID_EPOCH, so clamp later epochs to it.
    clamped_slot = F.least("slot", F.lit(MAX_VALID_EPOCH * SLOTS_PER_EPOCH))
    # Grouping sets would produce null keys, which take more memory to aggregate.
    grouping_keys = F.stack(
        F.lit(2), F.lit(""), "epoch", "staking_entity", F.lit(_ALL_EPOCHS).cast("long")
    )
    return (
        blocks.filter(F.col("slot") >= 0)
        .withColumn("epoch", F.floor(clamped_slot / SLOTS_PER_EPOCH))
        .join(active_ranges, "validatorindex")
        .filter((F.col("start") <= F.col("epoch")) & (F.col("epoch") < F.col("stop")))
        .select(grouping_keys.alias("staking_entity", "epoch"))
        .groupBy("staking_entity", "epoch")
        .agg(F.count("*").alias("blocks"))
    )


def _compute_cumulative_expected_blocks(
    active_ranges: DataFrame, block_counts: DataFrame
) -> DataFrame:
    """Compute an always-active validator's cumulative expected blocks before each range's start and stop epoch.

    The running sum covers at most a million epochs. It uses decimals to avoid losing precision when
    subtracting nearly equal values.
    """
    deltas = active_ranges.select(
        F.stack(F.lit(2), "start", F.lit(1), "stop", F.lit(-1)).alias("epoch", "change")
    )
    epoch_totals = (
        deltas.unionByName(
            block_counts.select("epoch", "blocks"), allowMissingColumns=True
        )
        .groupBy("epoch")
        .agg(F.sum("change").alias("change"), F.sum("blocks").alias("blocks"))
    )
    share = F.coalesce(
        F.try_divide("blocks", F.sum("change").over(global_time_window("epoch"))),
        F.lit(0),
    )
    shares = epoch_totals.select(
        "epoch", "change", share.cast("decimal(36,20)").alias("share")
    )
    running_totals = shares.withColumn(
        "expected", F.sum("share").over(global_time_window("epoch")) - F.col("share")
    )
    return running_totals.filter(F.col("change").isNotNull()).select(
        "epoch", "expected"
    )


def compute_proposal_luck(active_ranges: DataFrame, proposals: DataFrame) -> DataFrame:
    """Compute ``blocks``, ``expected_blocks`` and ``luck`` for each entity with a positive expected count.

    Blocks are deduplicated by proposer and slot, and count only if the proposer was active at that slot.
    """
    active_ranges = snapshot(active_ranges).rows
    block_counts = snapshot(
        _count_active_proposer_blocks(proposals, active_ranges)
    ).rows
    cumulative = snapshot(
        _compute_cumulative_expected_blocks(
            active_ranges, block_counts.filter(F.col("epoch") != _ALL_EPOCHS)
        )
    ).rows

    expected_per_validator = (F.col("at_stop") - F.col("at_start")).cast("double")
    expected = (
        count_occurrences(active_ranges.drop("validatorindex"), "validators")
        .join(cumulative.toDF("start", "at_start"), "start")
        .join(cumulative.toDF("stop", "at_stop"), "stop")
        .groupBy("staking_entity")
        .agg(
            F.sum(expected_per_validator * F.col("validators")).alias("expected_blocks")
        )
        .filter(F.col("expected_blocks") > 0)
    )
    proposed = block_counts.filter(F.col("epoch") == _ALL_EPOCHS).select(
        "staking_entity", "blocks"
    )
    return (
        expected.join(proposed, "staking_entity", "left")
        .fillna({"blocks": 0})
        .select(
            "staking_entity",
            "blocks",
            "expected_blocks",
            F.expr("blocks / expected_blocks as luck"),
        )
    )
