"""Detect gaps in the stored tables caused by failed fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.chain import SECONDS_PER_SLOT, slot_time
from stakelens.functions.utc import SECONDS_PER_HOUR
from stakelens.operators.sequences import CHUNK_WIDTH, find_missing_ranges

SLOTS_PER_HOUR = SECONDS_PER_HOUR // SECONDS_PER_SLOT


def find_index_gaps(validators: DataFrame) -> DataFrame:
    """Find missing index ranges between 0 and the maximum index for each ``table_name``."""
    indices = validators.filter(F.col("validatorindex") >= 0)
    return find_missing_ranges(indices, ["table_name"], "validatorindex", start=0)


def find_block_outages(
    proposals: DataFrame, min_slots: int = SLOTS_PER_HOUR
) -> DataFrame:
    """Find gaps of at least ``min_slots`` consecutive slots without a stored block, with their start times."""
    gaps = find_missing_ranges(
        proposals, [], "slot", min_slots, chunk_widths=[CHUNK_WIDTH]
    )
    return gaps.withColumn("started_at", slot_time(F.col("first_missing")))
