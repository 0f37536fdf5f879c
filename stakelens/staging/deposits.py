"""Normalize deposit identifiers and resolve the owner of each validator public key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.text import hex_prefixed
from stakelens.operators.joins import lookup_join
from stakelens.sources.tables import read_table

IDENTIFIER_COLUMNS = ("depositor", "validator", "withdrawal_credential")

# Default staking entity for unlabelled depositors.
UNKNOWN_ENTITY = "Unknown"


def normalize_deposit_identifiers(deposits: DataFrame) -> DataFrame:
    """Convert deposit identifiers to the ``0x``-prefixed format used by the other tables."""
    return deposits.withColumns(
        {name: hex_prefixed(F.col(name)) for name in IDENTIFIER_COLUMNS}
    )


def read_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deposits from ``data_dir`` and normalize their identifiers."""
    return normalize_deposit_identifiers(read_table(spark, data_dir, "deposits"))


def join_deposits_to_validators(
    deposits: DataFrame, validator_info: DataFrame
) -> DataFrame:
    """Add ``validatorindex`` to normalized deposits, with one row per validator record matching the public key."""
    validator_keys = validator_info.select(
        F.col("pubkey").alias("validator"), "validatorindex"
    )
    return deposits.join(validator_keys, "validator").select(
        *deposits.columns, "validatorindex"
    )


def get_primary_labels(labels: DataFrame) -> DataFrame:
    """Return the minimum ``label`` per labelled ``depositor``, so that joins never fan out."""
    valid_labels = labels.filter(
        F.col("depositor").isNotNull() & F.col("label").isNotNull()
    )
    return valid_labels.groupBy("depositor").agg(F.min("label").alias("label"))


def with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the primary ``label`` of each row's ``depositor``; null if it has none."""
    return lookup_join(df, get_primary_labels(labels), "depositor")


def with_staking_entity(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``staking_entity``: the primary label of each row's ``depositor``, or ``UNKNOWN_ENTITY``."""
    entity = F.coalesce("label", F.lit(UNKNOWN_ENTITY))
    return with_label(df, labels).withColumn("staking_entity", entity).drop("label")


def get_pubkey_owners(deposits: DataFrame) -> DataFrame:
    """Return each ``pubkey`` in the normalized deposits with the ``depositor`` that first funded it.

    ``first_block`` is that deposit's block, and ``deposit_rows`` counts all deposits to the key.
    Later deposits are treated as top-ups, regardless of the depositor.
    """
    funding = F.when(
        F.col("depositor").isNotNull(),
        F.struct(F.isnull("block_number"), "block_number", "depositor"),
    )
    return (
        deposits.filter(F.col("validator").isNotNull())
        .groupBy(F.col("validator").alias("pubkey"))
        .agg(F.min(funding).alias("first"), F.count("*").alias("deposit_rows"))
        .select(
            "pubkey",
            "first.depositor",
            F.col("first.block_number").alias("first_block"),
            "deposit_rows",
        )
    )
