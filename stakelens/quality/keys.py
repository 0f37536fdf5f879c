"""Uniqueness constraints on the staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.operators.joins import union_all
from stakelens.operators.picks import find_duplicate_keys


class DuplicateKeyError(ValueError):
    """Raised when a table violates its unique key constraint."""


def _find_key_violations(
    rule: str, df: DataFrame, index_col: str, *slot_cols: str
) -> DataFrame:
    return find_duplicate_keys(df, [index_col, *slot_cols]).select(
        F.lit(rule).alias("rule"),
        F.col(index_col).alias("validator_index"),
        (F.col(*slot_cols) if slot_cols else F.lit(None).cast("long")).alias("slot"),
        "row_count",
    )


def find_staging_violations(
    validators: DataFrame, proposals: DataFrame, latest_clients: DataFrame
) -> DataFrame:
    """Find duplicate keys in the deduplicated validator records, the blocks and the latest clients."""
    return union_all(
        [
            _find_key_violations("validator", validators, "validatorindex"),
            _find_key_violations("block", proposals, "proposer_index", "slot"),
            _find_key_violations("latest_client", latest_clients, "validator_index"),
        ]
    )
