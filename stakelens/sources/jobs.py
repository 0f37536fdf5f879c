"""Entry points that expose landed data as typed rows."""

from pyspark.sql import DataFrame, SparkSession

from stakelens.sources import feeds
from stakelens.sources.peer_exports import ingest_peer_exports
from stakelens.sources.tables import read_table
from stakelens.sources.warehouse import Warehouse


def _read_landed_rows(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    rows = feeds.extract_feed_rows(read_table(spark, data_dir, "feed_responses"), feed)
    return rows.select("response_id", "position", *feed.schema.names)


def read_block_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed block predictions, with their source response ID and position."""
    return _read_landed_rows(spark, data_dir, feeds.BLOCKS)


def read_validator_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed validator records, with their source response ID and position."""
    return _read_landed_rows(spark, data_dir, feeds.VALIDATOR_INFO)


def read_validator_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed validator rewards, with their source response ID and position."""
    return _read_landed_rows(spark, data_dir, feeds.VALIDATOR_PERFORMANCE)


def read_query_results(
    spark: SparkSession, data_dir: str, *, feed: str = feeds.DEPOSITS.name
) -> DataFrame:
    """Read all rows of a saved query's completed results, with their source response ID and position."""
    return _read_landed_rows(spark, data_dir, feeds.named(feed, feeds.RESULT_FEEDS))


def import_peer_exports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest connectable peers from a directory of JSON Lines exports and quarantine malformed lines."""
    return ingest_peer_exports(
        Warehouse.at(spark, output_dir), spark.read.text(data_dir)
    )
