"""Entry points for the streaming jobs.

Each job processes the files that have landed in ``data_dir`` since it last ran with the same
``output_dir``, stops, and returns its table. To keep a stream running instead, start its writer
with a processing-time trigger.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.utc import DEFAULT_AS_OF
from stakelens.sources.feeds import VALIDATOR_FEEDS
from stakelens.sources.tables import read_table, stream_table
from stakelens.sources.warehouse import Warehouse
from stakelens.streaming import dashboard, feeds, peers, totals
from stakelens.streaming.batches import run_until_caught_up


def stream_blocks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load and deduplicate block predictions as responses arrive."""
    warehouse = Warehouse.at(spark, output_dir)
    run_until_caught_up(
        feeds.block_stream(
            stream_table(spark, data_dir, "feed_responses", files_per_batch), warehouse
        )
    )
    return feeds.get_blocks_table(warehouse).read()


def stream_validator_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route incoming validator pages to the two validator tables and return the union of their main columns."""
    warehouse = Warehouse.at(spark, output_dir)
    responses = stream_table(spark, data_dir, "feed_responses", files_per_batch)
    run_until_caught_up(feeds.validator_page_stream(responses, warehouse))
    info, performance = (
        feeds.get_pages_table(warehouse, feed)
        .read()
        .withColumn("feed", F.lit(feed.name))
        for feed in VALIDATOR_FEEDS
    )
    combined_df = info.unionByName(performance, allowMissingColumns=True)
    return combined_df.select(
        "feed", "response_id", "validatorindex", "pubkey", "balance", "performance31d"
    )


def stream_deposits(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load both deposit feeds into one table of normalized deposits as responses arrive."""
    warehouse = Warehouse.at(spark, output_dir)
    responses = stream_table(spark, data_dir, "feed_responses", files_per_batch)
    run_until_caught_up(feeds.deposit_stream(responses, warehouse))
    return feeds.get_deposits_table(warehouse).read()


def stream_deposit_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match incoming deposits to the indices of validator records fetched up to three days later."""
    warehouse = Warehouse.at(spark, output_dir)
    responses = stream_table(spark, data_dir, "feed_responses", files_per_batch)
    run_until_caught_up(feeds.deposit_match_stream(responses, warehouse))
    return feeds.get_matches_table(warehouse).read()


def stream_peer_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Update the current peers, their network operators and execution clients as exports arrive."""
    warehouse = Warehouse.at(spark, output_dir, seed_dir=data_dir)
    run_until_caught_up(
        peers.build_peer_stream(
            stream_table(spark, data_dir, "peers", files_per_batch), warehouse, as_of
        )
    )
    return peers.live_peers(warehouse)


def stream_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Update the five block, validator and deposit dashboard tables and return their union."""
    warehouse = Warehouse.at(spark, output_dir, seed_dir=data_dir)
    responses = stream_table(spark, data_dir, "feed_responses", files_per_batch)
    run_until_caught_up(
        dashboard.dashboard_stream(responses, warehouse, as_of, defer_joins=True)
    )
    dashboard.bootstrap_dashboard(warehouse, as_of)
    return dashboard.build_overview(warehouse)


def stream_hourly_proposals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update hourly block counts per client as blocks arrive."""
    warehouse = Warehouse.at(spark, output_dir)
    blocks = stream_table(spark, data_dir, "block_proposals", files_per_batch)
    run_until_caught_up(totals.build_hourly_proposal_stream(blocks, warehouse))
    return totals.HOURLY_PROPOSALS.read(warehouse)


def stream_latest_client(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track every validator's first and latest client as blocks arrive."""
    warehouse = Warehouse.at(spark, output_dir)
    blocks = stream_table(spark, data_dir, "block_proposals", files_per_batch)
    run_until_caught_up(totals.build_validator_client_stream(blocks, warehouse))
    return totals.VALIDATOR_CLIENTS.read(warehouse)


def stream_entity_deposits(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update weekly deposit totals per staking entity as deposits arrive."""
    warehouse = Warehouse.at(spark, output_dir)
    deposits = stream_table(spark, data_dir, "deposits", files_per_batch)
    labels = read_table(spark, data_dir, "depositor_labels")
    run_until_caught_up(totals.build_entity_deposit_stream(deposits, labels, warehouse))
    return totals.get_entity_deposits_table(warehouse).read()
