"""Streaming ingestion of landed feed responses.

Rows may arrive arbitrarily late, so no watermark could safely evict deduplication or join state.
These streams keep no such state. They query their own stored tables instead, reading only the slot
or time ranges that a batch affects.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stakelens.functions.chain import DEPOSIT_CONTRACT_BLOCK, slot_time
from stakelens.functions.utc import SECONDS_PER_HOUR
from stakelens.operators.joins import unseen
from stakelens.session import cached, run_concurrently
from stakelens.sources import feeds
from stakelens.sources.feeds import Feed
from stakelens.sources.schemas import (
    BOOLEAN,
    DEPOSIT,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from stakelens.sources.warehouse import Table, Warehouse
from stakelens.staging.blocks import slot_bucket, collect_slot_buckets
from stakelens.staging.deposits import normalize_deposit_identifiers
from stakelens.streaming.batches import build_batch_writer

# A validator record is expected to arrive within this many hours after its deposit.
MATCH_WINDOW_HOURS = 72


def get_blocks_table(warehouse: Warehouse) -> Table:
    """Return the table of distinct block predictions. ``slot_time`` is null outside the timestamp range."""
    schema = build_schema(
        proposer_index=LONG, slot=LONG, predicted_client=STRING, slot_time=TIMESTAMP
    )
    return warehouse.table("live_blocks", schema).bucketed_by(slot_bucket())


def get_pages_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of a validator feed's rows, each with its ``response_id``."""
    return warehouse.table(
        f"live_{feed.name}", extend_schema(feed.schema, response_id=LONG)
    )


def get_failed_pages_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of a validator feed's failed responses, which need to be refetched."""
    return warehouse.table(
        f"failed_{feed.name}_pages", build_schema(response_id=LONG, run_at=TIMESTAMP)
    )


def get_deposits_table(warehouse: Warehouse) -> Table:
    """Return the table of normalized deposits from both feeds, each with its ``response_id``."""
    return warehouse.table(
        "live_deposits", StructType([*build_schema(response_id=LONG), *DEPOSIT])
    )


def get_pubkey_events_table(warehouse: Warehouse) -> Table:
    """Return the table of public key events. ``number`` is a deposit's block or a validator record's index."""
    schema = build_schema(
        pubkey=STRING,
        is_deposit=BOOLEAN,
        number=LONG,
        response_id=LONG,
        run_micros=LONG,
    )
    return warehouse.table("key_sightings", schema)


def get_matches_table(warehouse: Warehouse) -> Table:
    """Return the table of matches between deposits and validator records."""
    schema = build_schema(
        pubkey=STRING,
        validatorindex=LONG,
        block_number=LONG,
        deposit_response_id=LONG,
        validator_response_id=LONG,
    )
    return warehouse.table("deposit_matches", schema)


def _append_new_blocks(warehouse: Warehouse, batch: DataFrame) -> None:
    table = get_blocks_table(warehouse)
    with cached(batch):
        if affected_buckets := collect_slot_buckets(batch):
            existing_blocks = table.read_buckets(
                lambda bucket: bucket in affected_buckets
            )
            table.append(
                unseen(batch, existing_blocks).withColumn(
                    "slot_time", slot_time(F.col("slot"))
                )
            )


def block_stream(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append block predictions with a non-null slot, dropping duplicates no matter how late they arrive."""
    blocks = feeds.extract_block_predictions(responses).filter(
        F.col("slot").isNotNull()
    )
    blocks = blocks.select("proposer_index", "slot", "predicted_client")
    return build_batch_writer(blocks, warehouse, "blocks", _append_new_blocks)


def _append_pages(warehouse: Warehouse, responses: DataFrame, feed: Feed) -> None:
    pages_table = get_pages_table(warehouse, feed)
    failed_pages_table = get_failed_pages_table(warehouse, feed)
    with cached(feeds.parse_responses(responses, feed)) as parsed_responses:
        pages_table.append(
            feeds.filter_parsed_rows(parsed_responses).select(pages_table.schema.names)
        )
        failed_pages_table.append(
            parsed_responses.filter(~F.col("usable")).select(
                failed_pages_table.schema.names
            )
        )


def _route_pages(warehouse: Warehouse, responses: DataFrame) -> None:
    jobs = {
        feed.name: partial(_append_pages, warehouse, responses, feed)
        for feed in feeds.VALIDATOR_FEEDS
    }
    run_concurrently(warehouse.spark, jobs)


def validator_page_stream(
    responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Route each validator page's rows to its feed's table, and record failed pages."""
    pages = responses.filter(
        F.col("feed").isin([feed.name for feed in feeds.VALIDATOR_FEEDS])
    )
    return build_batch_writer(pages, warehouse, "validator_pages", _route_pages)


def deposit_stream(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Normalize both feeds' deposits after the deposit contract's block and append them to one table."""
    # The two feeds share a schema, so giving them the same name lets a single scan parse both.
    deposit_responses = responses.filter(
        F.col("feed").isin([feed.name for feed in feeds.DEPOSIT_FEEDS])
    )
    feed_rows = feeds.extract_feed_rows(
        deposit_responses.withColumn("feed", F.lit(feeds.DEPOSITS.name)), feeds.DEPOSITS
    )
    deposits = normalize_deposit_identifiers(
        feed_rows.filter(F.col("block_number") > DEPOSIT_CONTRACT_BLOCK)
    )
    deposits = deposits.select(get_deposits_table(warehouse).schema.names)
    return build_batch_writer(
        deposits,
        warehouse,
        "deposits",
        lambda run_warehouse, batch: get_deposits_table(run_warehouse).append(batch),
    )


def _to_pubkey_events(
    rows: DataFrame, key: str, number: str, is_deposit: bool
) -> DataFrame:
    return rows.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("pubkey"),
        F.lit(is_deposit).alias("is_deposit"),
        F.col(number).alias("number"),
        "response_id",
        F.unix_micros("run_at").alias("run_micros"),
    )


def _join_within_window(
    deposit_side: DataFrame, record_side: DataFrame, window_micros: int
) -> DataFrame:
    def select_events(events: DataFrame, condition: Column, *aliases: str) -> DataFrame:
        return (
            events.filter(condition)
            .select("pubkey", "number", "response_id", "run_micros")
            .toDF("pubkey", *aliases)
        )

    deposits = select_events(
        deposit_side,
        F.col("is_deposit"),
        "block_number",
        "deposit_response_id",
        "deposited",
    )
    records = select_events(
        record_side,
        ~F.col("is_deposit"),
        "validatorindex",
        "validator_response_id",
        "recorded",
    )
    return deposits.join(records, "pubkey").filter(
        (F.col("recorded") - F.col("deposited")).between(0, window_micros)
    )


def _append_matches(window_micros: int, warehouse: Warehouse, batch: DataFrame) -> None:
    events_table = get_pubkey_events_table(warehouse)
    matches_table = get_matches_table(warehouse)
    event_time = F.col("run_micros")
    new_events = events_table.append(
        batch, earliest=F.min(event_time), latest=F.max(event_time)
    )
    if new_events.count:
        in_window = event_time.between(
            new_events.metrics["earliest"] - window_micros,
            new_events.metrics["latest"] + window_micros,
        )
        prior_events = events_table.read_before_run().filter(in_window)
        matches = _join_within_window(
            new_events.rows, prior_events.union(new_events.rows), window_micros
        ).union(_join_within_window(prior_events, new_events.rows, window_micros))
        matches_table.append(matches.select(matches_table.schema.names))


def deposit_match_stream(
    responses: DataFrame, warehouse: Warehouse, window_hours: int = MATCH_WINDOW_HOURS
) -> DataStreamWriter:
    """Join deposits on public key to the validator records fetched 0 to ``window_hours`` hours later.

    A match is written by the batch that completes it, regardless of which side arrives first.
    """
    deposits = normalize_deposit_identifiers(
        feeds.extract_feed_rows(responses, feeds.DEPOSITS)
    )
    records = feeds.extract_feed_rows(responses, feeds.VALIDATOR_INFO)
    events = _to_pubkey_events(deposits, "validator", "block_number", is_deposit=True)
    events = events.union(
        _to_pubkey_events(records, "pubkey", "validatorindex", is_deposit=False)
    )
    job = partial(_append_matches, window_hours * SECONDS_PER_HOUR * 1_000_000)
    return build_batch_writer(events, warehouse, "deposit_matches", job)
