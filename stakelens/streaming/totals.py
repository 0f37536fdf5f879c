"""Streaming aggregations over blocks and deposits. Late-arriving rows update the group they belong to."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stakelens.functions.chain import ETH_PER_VALIDATOR, slot_to_unix_seconds
from stakelens.functions.utc import SECONDS_PER_HOUR, to_utc_date, truncate_to_week
from stakelens.operators.joins import count_occurrences, semi_join
from stakelens.operators.picks import argmax
from stakelens.operators.sequences import bucket_start
from stakelens.sources.folders import snapshot
from stakelens.sources.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from stakelens.sources.warehouse import Table, Warehouse
from stakelens.staging.blocks import get_client_guesses
from stakelens.staging.deposits import (
    UNKNOWN_ENTITY,
    normalize_deposit_identifiers,
    get_primary_labels,
)
from stakelens.streaming.batches import KeyedTable, build_batch_writer

HOURLY_PROPOSALS = KeyedTable(
    "hourly_proposals",
    keys=("hour_start", "predicted_client"),
    schema=build_schema(
        hour_start=TIMESTAMP, predicted_client=STRING, proposals=LONG, last_slot=LONG
    ),
)

VALIDATOR_CLIENTS = KeyedTable(
    "live_validator_clients",
    keys=("validator_index",),
    schema=build_schema(
        validator_index=LONG,
        first_slot=LONG,
        first_client=STRING,
        latest_slot=LONG,
        latest_client=STRING,
        proposals=LONG,
    ),
)


def get_entity_deposits_table(warehouse: Warehouse) -> Table:
    """Return the table of deposit totals per week and staking entity."""
    schema = build_schema(
        week=DATE, staking_entity=STRING, deposit_rows=LONG, eth_deposited=LONG
    )
    return warehouse.table("weekly_entity_deposits", schema)


def build_hourly_proposal_stream(
    proposals: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count block rows per clock hour and client, with one state entry per group."""
    hour_start = F.timestamp_seconds(
        bucket_start(slot_to_unix_seconds(F.col("slot")), SECONDS_PER_HOUR)
    )
    counts = (
        proposals.filter(F.col("slot").isNotNull())
        .groupBy(hour_start.alias("hour_start"), "predicted_client")
        .agg(F.count("*").alias("proposals"), F.max("slot").alias("last_slot"))
    )
    return HOURLY_PROPOSALS.writer(counts, warehouse)


def build_validator_client_stream(
    proposals: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Track the client of each validator's first and latest block, with one state entry per validator."""
    clients = (
        get_client_guesses(proposals)
        .groupBy("validator_index")
        .agg(
            F.min("slot").alias("first_slot"),
            argmax("client", -F.col("slot")).alias("first_client"),
            F.max("slot").alias("latest_slot"),
            argmax("client", F.col("slot")).alias("latest_client"),
            F.count("*").alias("proposals"),
        )
    )
    return VALIDATOR_CLIENTS.writer(clients, warehouse)


def _update_deposit_totals(
    labels: DataFrame, warehouse: Warehouse, batch: DataFrame
) -> None:
    table = get_entity_deposits_table(warehouse)
    counts = snapshot(count_occurrences(batch, "deposit_rows")).rows
    labelled_counts = counts.join(
        semi_join(labels, counts, "depositor"), "depositor", "left"
    )
    entity_counts = labelled_counts.withColumn(
        "staking_entity", F.coalesce("label", F.lit(UNKNOWN_ENTITY))
    )
    deposit_count = F.sum("deposit_rows")
    table.replace(
        table.read()
        .unionByName(entity_counts, allowMissingColumns=True)
        .groupBy("week", "staking_entity")
        .agg(
            deposit_count.alias("deposit_rows"),
            (deposit_count * ETH_PER_VALIDATOR).alias("eth_deposited"),
        )
    )


def build_entity_deposit_stream(
    deposits: DataFrame, labels: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Add incoming deposits to the totals for their week and staking entity.

    Each batch is pre-aggregated before the label join, so a high-volume depositor contributes only
    one row per week. Spark does not allow such an aggregation before a stateful one. Labels are
    deduplicated to one per depositor once, when the stream starts.
    """
    dated_deposits = normalize_deposit_identifiers(deposits).filter(
        F.col("block_time").isNotNull()
    )
    weekly_deposits = dated_deposits.select(
        truncate_to_week(to_utc_date(F.col("block_time"))).alias("week"), "depositor"
    )
    job = partial(_update_deposit_totals, snapshot(get_primary_labels(labels)).rows)
    return build_batch_writer(weekly_deposits, warehouse, "entity_deposits", job)
