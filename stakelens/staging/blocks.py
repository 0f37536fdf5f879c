"""Block staging views: each validator's first and latest proposals, and deduplicated client predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.chain import slot_date, slot_time
from stakelens.operators.picks import argmax, rows_at_extreme

# Blocks are partitioned into ranges of this many slots (about five weeks). Ranges map round-robin to
# a fixed number of buckets, so outlier slots cannot create an unbounded number of directories.
SLOTS_PER_BUCKET = 1 << 18
SLOT_BUCKETS = 1024


def slot_bucket() -> Column:
    """Return an expression that maps a block's ``slot`` to its storage bucket."""
    return F.floor(
        F.pmod("slot", F.lit(SLOTS_PER_BUCKET * SLOT_BUCKETS)) / SLOTS_PER_BUCKET
    )


def collect_slot_buckets(blocks: DataFrame) -> set[int]:
    """Collect the distinct slot buckets of the given blocks."""
    return set(blocks.agg(F.collect_set(slot_bucket())).first()[0])


def get_latest_client_rows(proposals: DataFrame) -> DataFrame:
    """Return ``validator_index`` and ``client`` for all rows at each proposer's latest slot, including duplicates."""
    latest_df = rows_at_extreme(proposals, "proposer_index", "slot", F.desc)
    return latest_df.select(
        F.col("proposer_index").alias("validator_index"),
        F.col("predicted_client").alias("client"),
    )


def to_proposer_columns(latest_clients: DataFrame) -> DataFrame:
    """Rename the output columns of :func:`get_latest_client_rows` to match the block table."""
    return latest_clients.withColumnsRenamed(
        {"validator_index": "proposer_index", "client": "predicted_client"}
    )


def get_first_proposals(proposals: DataFrame) -> DataFrame:
    """Return all rows at each proposer's earliest slot, including duplicates, with ``slot_time`` added."""
    earliest_df = rows_at_extreme(proposals, "proposer_index", "slot", F.asc)
    return earliest_df.select(
        "proposer_index",
        "slot",
        slot_time(F.col("slot")).alias("slot_time"),
        "predicted_client",
    )


def count_proposals_per_day(proposals: DataFrame) -> DataFrame:
    """Count rows per ``slot_date`` and client. Nulls in either key form their own group."""
    per_day = proposals.groupBy(
        slot_date(F.col("slot")).alias("slot_date"), "predicted_client"
    )
    return per_day.agg(F.count("*").alias("total_proposals"))


def get_client_guesses(proposals: DataFrame) -> DataFrame:
    """Return client predictions with non-null ``validator_index``, ``slot`` and ``client``."""
    predictions = proposals.select("proposer_index", "slot", "predicted_client")
    return predictions.dropna().toDF("validator_index", "slot", "client")


def deduplicate_blocks(proposals: DataFrame) -> DataFrame:
    """Deduplicate :func:`get_client_guesses` by validator and slot, keeping the minimum ``client``."""
    return (
        get_client_guesses(proposals)
        .groupBy("validator_index", "slot")
        .agg(F.min("client").alias("client"))
    )


def current_clients(proposals: DataFrame) -> DataFrame:
    """Return each validator's highest-slot row from :func:`get_client_guesses`, breaking ties by minimum ``client``."""
    per_validator = get_client_guesses(proposals).groupBy("validator_index")
    return per_validator.agg(
        F.max("slot").alias("slot"), argmax("client", F.col("slot")).alias("client")
    )
