"""Classify depositors as pools, exchanges, services or whales based on their deposit behaviour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.utc import SECONDS_PER_DAY, SECONDS_PER_HOUR
from stakelens.models.classifier import Predictions, build_categorical_feature, classify
from stakelens.sources.warehouse import Warehouse

PREDICTIONS_TABLE = "predicted_depositor_types"

# Prefix of withdrawal credentials that pay to an address, as contracts require. Other credentials refer to a key.
ADDRESS_CREDENTIAL = "0x01"


def _log2_bucket(value: Column) -> Column:
    return build_categorical_feature(F.floor(F.log2(value + 1)))


def _fraction_bucket(fraction: Column, num_steps: int) -> Column:
    return build_categorical_feature(F.round(fraction * num_steps))


def build_depositor_features(deposits: DataFrame) -> DataFrame:
    """Build volume, frequency and uniformity features for each depositor from normalised deposits."""
    epoch_seconds = F.unix_seconds("block_time")
    deposit_count = F.col("deposits")
    depositor_stats = (
        deposits.filter(F.col("depositor").isNotNull())
        .groupBy("depositor")
        .agg(
            F.count("*").alias("deposits"),
            F.count_distinct(F.xxhash64("validator")).alias("keys"),
            F.count_distinct(F.xxhash64("withdrawal_credential")).alias("credentials"),
            F.count_if(
                F.col("withdrawal_credential").startswith(ADDRESS_CREDENTIAL)
            ).alias("to_address"),
            (F.max(epoch_seconds) - F.min(epoch_seconds)).alias("seconds"),
        )
    )
    return depositor_stats.select(
        "depositor",
        _log2_bucket(deposit_count - 1).alias("volume"),
        _log2_bucket(F.col("seconds") / SECONDS_PER_DAY).alias("days_active"),
        _log2_bucket(
            F.try_divide("seconds", deposit_count - 1) / SECONDS_PER_HOUR
        ).alias("hours_between"),
        _fraction_bucket(F.col("keys") / deposit_count, 4).alias("new_keys"),
        _fraction_bucket(F.col("credentials") / deposit_count, 4).alias(
            "new_credentials"
        ),
        _fraction_bucket(F.col("to_address") / deposit_count, 2).alias("to_address"),
    )


def predict_types(
    warehouse: Warehouse, deposits: DataFrame, labels: DataFrame
) -> Predictions:
    """Train on labelled depositors and predict depositor types. Addresses ending in 0 to 3 are the holdout set."""
    known_types = labels.groupBy("depositor").agg(
        F.min("depositor_type").alias("known")
    )
    examples = build_depositor_features(deposits).join(known_types, "depositor", "left")
    return classify(
        examples,
        "depositor",
        F.col("depositor").rlike(r"[0-3]\z"),
        warehouse.table(PREDICTIONS_TABLE),
    )
