"""Entry points for the staging jobs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stakelens.functions.utc import DEFAULT_AS_OF
from stakelens.operators.picks import find_duplicate_keys
from stakelens.sources.tables import read_table
from stakelens.sources.warehouse import Warehouse
from stakelens.staging import blocks, deposits, peers, validators

log = logging.getLogger(__name__)


def _write_and_log_duplicates(
    warehouse: Warehouse, table_name: str, df: DataFrame, key: str
) -> DataFrame:
    written_df = warehouse.table(table_name).replace(df).rows
    duplicates_table = warehouse.table(f"{table_name}_repeats")
    if duplicate_count := duplicates_table.replace(
        find_duplicate_keys(written_df, [key])
    ).count:
        log.warning(
            "%d values of %s repeat; see the table %s",
            duplicate_count,
            key,
            duplicates_table.name,
        )
    return written_df


def normalize_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deposits with their three identifiers in ``0x``-prefixed format."""
    return deposits.read_deposits(spark, data_dir)


def deposit_validator_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deposits to validator records on public key and return each match's depositor and validator index."""
    validator_info = read_table(spark, data_dir, "validator_info")
    joined_df = deposits.join_deposits_to_validators(
        deposits.read_deposits(spark, data_dir), validator_info
    )
    return joined_df.select("depositor", "validatorindex")


def distinct_validator_info(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write validator records without exact duplicates, and report any remaining duplicate indices."""
    records = validators.deduplicate_records(
        read_table(spark, data_dir, "validator_info")
    )
    return _write_and_log_duplicates(
        Warehouse.at(spark, output_dir),
        "distinct_validator_info",
        records,
        "validatorindex",
    )


def latest_client_per_validator(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the predicted client of each validator's latest block, and report validators with multiple rows."""
    latest_clients = blocks.get_latest_client_rows(
        read_table(spark, data_dir, "block_proposals")
    )
    return _write_and_log_duplicates(
        Warehouse.at(spark, output_dir),
        "latest_client_per_validator",
        latest_clients,
        "validator_index",
    )


def first_proposal_per_validator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validator's first proposed block, with its time and client."""
    return blocks.get_first_proposals(read_table(spark, data_dir, "block_proposals"))


def daily_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count block rows per day and predicted client over the full history."""
    return blocks.count_proposals_per_day(
        read_table(spark, data_dir, "block_proposals")
    )


def flatten_peers(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Flatten each nested peer document into one row."""
    return peers.flatten_peer_documents(read_table(spark, data_dir, "peers"), as_of)


def extract_node_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the execution client name and ID from each landed node page; both are empty on a lookup miss."""
    return peers.node_clients(read_table(spark, data_dir, "node_pages"))


def classify_hosting_provider(
    spark: SparkSession, data_dir: str, *, case_sensitive: bool = False
) -> DataFrame:
    """Return each network with its operator and the hosting provider shown on the dashboard."""
    operators = peers.get_network_operators(read_table(spark, data_dir, "asn_ranges"))
    return peers.with_hosting_provider(operators, case_sensitive)
