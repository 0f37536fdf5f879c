"""Entry points of the data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.operators.joins import union_all
from stakelens.quality import consistency, gaps, keys, responses
from stakelens.sources import feeds
from stakelens.sources.tables import read_table, read_tables
from stakelens.sources.warehouse import Warehouse
from stakelens.staging.blocks import get_latest_client_rows
from stakelens.staging.deposits import read_deposits
from stakelens.staging.validators import deduplicate_records


def validate_responses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate every landed response and quarantine the invalid ones; return the validation results."""
    raw_responses = read_table(spark, data_dir, "feed_responses")
    validated_df = responses.quarantine_responses(
        Warehouse.at(spark, output_dir), raw_responses
    ).rows
    return validated_df.select("response_id", "feed", "verdict", "row_count")


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that violate any of the three uniqueness constraints on the staging tables."""
    validator_info, blocks = read_tables(
        spark, data_dir, "validator_info", "block_proposals"
    )
    return keys.find_staging_violations(
        deduplicate_records(validator_info), blocks, get_latest_client_rows(blocks)
    )


def validator_index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index ranges missing from each validator table due to failed page fetches."""
    indices = union_all(
        read_table(spark, data_dir, feed.name).select(
            F.lit(feed.name).alias("table_name"), "validatorindex"
        )
        for feed in feeds.VALIDATOR_FEEDS
    )
    return gaps.find_index_gaps(indices)


def slot_gaps(
    spark: SparkSession, data_dir: str, *, shortest: int = gaps.SLOTS_PER_HOUR
) -> DataFrame:
    """Return block feed outages: gaps of at least ``shortest`` slots (default one hour) without a stored block."""
    return gaps.find_block_outages(
        read_table(spark, data_dir, "block_proposals"), shortest
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped rows and fan-out for each join used to build the dashboard tables."""
    deposits = read_deposits(spark, data_dir)
    labels, amounts, blocks = read_tables(
        spark, data_dir, "depositor_labels", "depositor_info", "block_proposals"
    )
    info, performance = read_tables(
        spark, data_dir, "validator_info", "validator_performance"
    )
    join_keys = {
        "deposit_validator": (deposits.select("validator"), info.select("pubkey")),
        "deposit_label": (deposits.select("depositor"), labels.select("depositor")),
        "info_label": (amounts.select("depositor"), labels.select("depositor")),
        "validator_performance": (
            info.select("validatorindex"),
            performance.select("validatorindex"),
        ),
        "proposer_validator": (
            blocks.select("proposer_index"),
            info.select("validatorindex"),
        ),
    }
    return union_all(
        consistency.compute_join_coverage(name, left, right)
        for name, (left, right) in join_keys.items()
    )


def reconcile_depositor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return depositors whose reported ETH total doesn't match their stored deposits."""
    return consistency.find_depositor_discrepancies(
        *read_tables(spark, data_dir, "deposits", "depositor_info")
    )


def depositor_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label changes that would occur if the latest complete result replaced the label table."""
    raw_responses, current_labels = read_tables(
        spark, data_dir, "feed_responses", "depositor_labels"
    )
    latest_labels = feeds.get_latest_complete_result(
        raw_responses, feeds.DEPOSITOR_LABELS
    )
    return consistency.diff_labels(
        current_labels, current_labels if latest_labels is None else latest_labels
    )
