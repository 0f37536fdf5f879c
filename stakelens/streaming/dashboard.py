"""Update the five block, validator and deposit dashboard tables as responses arrive.

Four live tables hold the deduplicated historical and feed rows. They are bucketed by ranges of
their cursor column, and a batch is deduplicated only against the buckets it affects. The blocks
table, by far the largest, is not rescanned for the dashboard: new blocks are merged incrementally
into monthly counts and into each proposer's first and latest blocks. A dashboard table is rewritten
only if one of its inputs has new rows.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stakelens.functions.chain import slot_date
from stakelens.functions.utc import load_timestamp, truncate_to_month
from stakelens.marts import proposals, staking
from stakelens.operators.joins import union_all, unseen
from stakelens.operators.picks import rows_at_extreme
from stakelens.session import run_concurrently
from stakelens.sources import feeds
from stakelens.sources.feeds import Feed
from stakelens.sources.folders import Written, snapshot
from stakelens.sources.schemas import DOUBLE, INPUT_TABLES, LONG, STRING, build_schema
from stakelens.sources.warehouse import Table, Warehouse
from stakelens.staging.blocks import (
    SLOT_BUCKETS,
    SLOTS_PER_BUCKET,
    get_latest_client_rows,
)
from stakelens.staging.deposits import normalize_deposit_identifiers
from stakelens.streaming.batches import build_batch_writer


@dataclass(frozen=True)
class LiveTable:
    """Deduplicated union of the input table ``name`` and its ``feed``, range-bucketed on ``ranged_by``."""

    name: str
    feed: Feed
    ranged_by: str

    @property
    def schema(self) -> StructType:
        """The input table's schema without ``last_updated``. Columns match the feed's fields by position."""
        return StructType(
            [
                column
                for column in INPUT_TABLES[self.name]
                if column.name != "last_updated"
            ]
        )

    def stored(self, warehouse: Warehouse) -> Table:
        """Return the backing warehouse table."""
        return warehouse.table(f"dashboard_{self.name}", self.schema).bucketed_by(
            self._bucket()
        )

    def history(self, warehouse: Warehouse) -> DataFrame:
        """Read the historical rows for the initial load."""
        return warehouse.table(self.name).read().select(self.schema.names)

    def delivered(self, responses: DataFrame) -> DataFrame:
        """Extract this feed's rows from ``responses``, materializing them to avoid reparsing."""
        feed_rows = feeds.extract_feed_rows(responses, self.feed).select(
            self.feed.schema.names
        )
        return snapshot(feed_rows.toDF(*self.schema.names)).rows

    def add(self, warehouse: Warehouse, df: DataFrame) -> Written:
        """Append the rows that are not already in the table."""
        table = self.stored(warehouse)
        affected_buckets = (
            set(df.agg(F.collect_set(self._bucket())).first()[0])
            if table.version()
            else set()
        )
        return table.append(
            unseen(df, table.read_buckets(lambda bucket: bucket in affected_buckets))
        )

    def _bucket(self) -> Column:
        wrapped_offset = F.pmod(self.ranged_by, F.lit(SLOTS_PER_BUCKET * SLOT_BUCKETS))
        return F.coalesce(
            F.floor(wrapped_offset / SLOTS_PER_BUCKET), F.lit(SLOT_BUCKETS)
        )


BLOCKS = LiveTable("block_proposals", feeds.BLOCKS, "slot")
VALIDATOR_RECORDS = LiveTable("validator_info", feeds.VALIDATOR_INFO, "validatorindex")
REWARDS = LiveTable(
    "validator_performance", feeds.VALIDATOR_PERFORMANCE, "validatorindex"
)
DEPOSITS = LiveTable("deposits", feeds.DEPOSITS, "block_number")
LIVE_TABLES = (BLOCKS, VALIDATOR_RECORDS, REWARDS, DEPOSITS)

_DASHBOARD_INPUTS = {
    "ui_proposals_by_client": (BLOCKS,),
    "ui_validator_first_proposals": (BLOCKS,),
    "ui_client_performance": (BLOCKS, REWARDS),
    "ui_depositor_performance": (DEPOSITS, VALIDATOR_RECORDS, REWARDS),
    "ui_staking_client_distribution": (DEPOSITS, VALIDATOR_RECORDS, BLOCKS),
}

# The overview schema, and the mapping from dashboard columns to overview columns.
_OVERVIEW_SCHEMA = build_schema(
    month=STRING, entity=STRING, client=STRING, validator=LONG, value=DOUBLE
)
_OVERVIEW_COLUMN_MAPPING = {
    **dict.fromkeys(("proposal_month", "first_proposal_month"), "month"),
    **dict.fromkeys(("depositor_label", "staking_entity"), "entity"),
    "predicted_client": "client",
    **dict.fromkeys(
        ("total_proposals", "total_validators", "tot_validators", "apr"), "value"
    ),
}


def get_dashboard_table(warehouse: Warehouse, name: str) -> Table:
    """Return the live version of a dashboard table, which is separate from the one batch jobs rebuild."""
    return warehouse.table(f"live_{name}")


def build_overview(warehouse: Warehouse) -> DataFrame:
    """Union all five dashboard tables under a common schema, tagging each row with its ``table_name``."""

    def read_overview_rows(name: str) -> DataFrame:
        df = (
            get_dashboard_table(warehouse, name)
            .read()
            .withColumnsRenamed(_OVERVIEW_COLUMN_MAPPING)
        )
        return df.to(_OVERVIEW_SCHEMA).select(F.lit(name).alias("table_name"), "*")

    return union_all(map(read_overview_rows, _DASHBOARD_INPUTS))


def _aggregate_blocks_by_month(blocks: DataFrame) -> DataFrame:
    """Sum ``blocks`` per client and month, using the group's maximum ``slot`` to represent the month.

    Slots outside the supported date range have a null month. Grouping by sign keeps far-past and
    far-future slots separate.
    """
    month = truncate_to_month(slot_date(F.col("slot")))
    grouped_blocks = blocks.groupBy("predicted_client", month, F.signum("slot"))
    totals = grouped_blocks.agg(
        F.max("slot").alias("slot"), F.sum("blocks").alias("blocks")
    )
    return totals.select("predicted_client", "slot", "blocks")


def _update_block_summaries(
    warehouse: Warehouse, new_blocks: Written
) -> list[DataFrame]:
    """Merge new blocks into the monthly counts, first blocks and latest blocks, and return all three."""

    def update_summary(
        name: str, df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        table = warehouse.table(f"dashboard_{name}", df.schema)
        return (
            table.replace(aggregate_fn(table.read().union(df))).rows
            if new_blocks.count
            else table.read()
        )

    select_per_proposer = partial(rows_at_extreme, key="proposer_index", value="slot")
    summaries = {
        "monthly_blocks": (
            new_blocks.rows.selectExpr("predicted_client", "slot", "1L as blocks"),
            _aggregate_blocks_by_month,
        ),
        "first_blocks": (new_blocks.rows, partial(select_per_proposer, order=F.asc)),
        "latest_blocks": (new_blocks.rows, partial(select_per_proposer, order=F.desc)),
    }
    jobs = {
        name: partial(update_summary, name, *summary)
        for name, summary in summaries.items()
    }
    return list(run_concurrently(warehouse.spark, jobs).values())


def _update_dashboard(
    warehouse: Warehouse,
    table_names: Collection[str],
    write_results: Mapping[str, Written],
    as_of: datetime,
) -> None:
    monthly_blocks, first_blocks, latest_blocks = _update_block_summaries(
        warehouse, write_results[BLOCKS.name]
    )
    records = VALIDATOR_RECORDS.stored(warehouse).read()
    rewards = REWARDS.stored(warehouse).read()
    deposits_and_labels = (
        normalize_deposit_identifiers(DEPOSITS.stored(warehouse).read()),
        warehouse.table("depositor_labels").read(),
    )
    clients = get_latest_client_rows(latest_blocks)
    recent_groups = proposals.in_recent_months(
        monthly_blocks, as_of, "proposal_month"
    ).groupBy("proposal_month", "predicted_client")
    tables = {
        "ui_proposals_by_client": recent_groups.agg(
            F.sum("blocks").alias("total_proposals"), load_timestamp(as_of)
        ),
        "ui_validator_first_proposals": proposals.validator_first_proposals(
            first_blocks, as_of
        ),
        "ui_client_performance": proposals.client_performance(clients, rewards, as_of),
        "ui_depositor_performance": staking.depositor_performance(
            *deposits_and_labels, records, rewards, as_of
        ),
        "ui_staking_client_distribution": staking.staking_client_distribution(
            *deposits_and_labels, records, clients, as_of
        ),
    }
    refresh_jobs = {
        name: partial(get_dashboard_table(warehouse, name).replace, tables[name])
        for name in table_names
        if any(
            write_results[live_table.name].count
            for live_table in _DASHBOARD_INPUTS[name]
        )
        or not get_dashboard_table(warehouse, name).version()
    }
    run_concurrently(warehouse.spark, refresh_jobs)


def _ingest_rows(
    warehouse: Warehouse,
    live_tables: Collection[LiveTable],
    get_rows: Callable[[LiveTable], DataFrame],
    table_names: Collection[str],
    as_of: datetime,
) -> None:
    """Append new rows to ``live_tables``, then update the dashboard tables in ``table_names``."""

    def append_rows(live_table: LiveTable) -> Written:
        return live_table.add(warehouse, get_rows(live_table))

    write_results = run_concurrently(
        warehouse.spark,
        {
            live_table.name: partial(append_rows, live_table)
            for live_table in live_tables
        },
    )
    _update_dashboard(warehouse, table_names, write_results, as_of)


def bootstrap_dashboard(
    warehouse: Warehouse, as_of: datetime, blocks_only: bool = False
) -> None:
    """Build any missing dashboard tables by ingesting the warehouse's input tables as one batch."""
    live_tables = (BLOCKS,) if blocks_only else LIVE_TABLES
    table_names = [
        name
        for name, inputs in _DASHBOARD_INPUTS.items()
        if all(live_table in live_tables for live_table in inputs)
    ]
    if missing_tables := [
        name
        for name in table_names
        if not get_dashboard_table(warehouse, name).version()
    ]:
        run_warehouse = warehouse.for_run("dashboard_history")
        _ingest_rows(
            run_warehouse,
            live_tables,
            lambda live_table: live_table.history(warehouse),
            missing_tables,
            as_of,
        )


def dashboard_stream(
    responses: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    defer_joins: bool = False,
) -> DataStreamWriter:
    """Ingest each batch, including late rows and rows with null keys, and update the dashboard tables.

    On the first start, the warehouse's input tables are ingested as one batch. New labels or a later
    ``as_of`` take effect in a dashboard table with the next batch that changes it.

    A batch rebuilds the tables that join multiple live tables. With ``defer_joins``, these are skipped
    during the initial load and built by the first batch instead. If the stream stops before any batch
    arrives, call :func:`bootstrap_dashboard` to build them.
    """
    warehouse.require(
        "depositor_labels", *[live_table.name for live_table in LIVE_TABLES]
    )
    bootstrap_dashboard(warehouse, as_of, blocks_only=defer_joins)

    def process_batch(run_warehouse: Warehouse, batch: DataFrame) -> None:
        partitioned_batch = feeds.partition_by_feed(
            batch, [live_table.feed for live_table in LIVE_TABLES]
        )

        def get_pending_rows(live_table: LiveTable) -> DataFrame:
            feed_rows = live_table.delivered(partitioned_batch)
            return (
                feed_rows
                if live_table.stored(run_warehouse).version()
                else live_table.history(warehouse).union(feed_rows)
            )

        _ingest_rows(
            run_warehouse, LIVE_TABLES, get_pending_rows, _DASHBOARD_INPUTS, as_of
        )

    return build_batch_writer(responses, warehouse, "dashboard", process_batch)
