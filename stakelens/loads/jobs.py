"""Entry points of the loads.

Each takes what has landed from ``data_dir``, whose tables are also the history that the stored
tables start from, and writes to the warehouse at ``output_dir``. Without one it does a trial run
in a new scratch warehouse. The cursor loads can instead continue a table at a JDBC ``database_url``.
``extra_fields`` declares further fields of a feed's rows to store, as in ``"fee bigint, note string"``.
"""

from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.utc import DEFAULT_AS_OF
from stakelens.loads import all_fields, blocks, enrichment, peers, results, validators
from stakelens.loads.cursors import BLOCK_CURSOR, INDEX_CURSOR, PEER_CURSOR, SLOT_CURSOR
from stakelens.loads.database import load_database
from stakelens.operators.joins import not_in, union_all
from stakelens.session import run_concurrently
from stakelens.sources import feeds
from stakelens.sources.database import Database
from stakelens.sources.schemas import (
    FEED_TABLES,
    FLAT_PEER,
    LONG,
    STRING,
    TOTAL,
    build_schema,
)
from stakelens.sources.tables import read_table, read_tables, create_report_df
from stakelens.sources.warehouse import Warehouse
from stakelens.staging.deposits import read_deposits
from stakelens.staging.peers import current_peers


def _open_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    landed: str = "feed_responses",
) -> tuple[Warehouse, DataFrame]:
    return Warehouse.at(spark, output_dir, seed_dir=data_dir), read_table(
        spark, data_dir, landed
    )


def _open_target(
    spark: SparkSession, data_dir: str, output_dir: str | None, database_url: str | None
) -> tuple[Warehouse | Database, DataFrame]:
    if database_url:
        return Database(spark, database_url), read_table(
            spark, data_dir, "feed_responses"
        )
    return _open_warehouse(spark, data_dir, output_dir)


def load_peers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the crawler's exports in turn, keeping the peers changed since the cursor; return the table."""
    warehouse, documents = _open_warehouse(spark, data_dir, output_dir, "peers")
    peers.replace_changed_peers(warehouse, documents, as_of)
    return peers.get_changed_peers_table(warehouse).read()


def upsert_peers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge the crawler's exports into a table of every node's newest document; return the table."""
    return peers.merge_peers(
        *_open_warehouse(spark, data_dir, output_dir, "peers"), as_of
    ).rows.select(FLAT_PEER.names)


def peer_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cursor and the row counts of every run of the peer load."""
    return peers.compute_run_metrics(read_table(spark, data_dir, "peers"))


def load_blocks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database_url: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append the landed block predictions past the slot cursor; return the appended rows."""
    return blocks.append_blocks(
        *_open_target(spark, data_dir, output_dir, database_url), as_of
    ).rows


def catch_up_block_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the missed runs of the block feed in order; return what each run appended and dropped."""
    return blocks.catch_up_runs(*_open_warehouse(spark, data_dir, output_dir), as_of)


def merge_late_blocks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge new, late and corrected predictions into the block table; return it with each row's action."""
    return blocks.merge_blocks(
        *_open_warehouse(spark, data_dir, output_dir), as_of
    ).drop("last_updated")


def merge_latest_clients(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update each validator's latest client from the landed blocks; return the validators that changed."""
    return blocks.advance_client_state(*_open_warehouse(spark, data_dir, output_dir))


def load_validators(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database_url: str | None = None,
    table_name: str = "validator_info",
    extra_fields: str | None = None,
) -> DataFrame:
    """Append the landed pages of either validator table past its index cursor; return the appended rows."""
    target, responses = _open_target(spark, data_dir, output_dir, database_url)
    return validators.append_validators(
        target, responses, table_name, extra_fields
    ).rows


def load_validator_info(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the landed validator records past the index cursor; return the appended rows."""
    return load_validators(
        spark, data_dir, output_dir=output_dir, table_name="validator_info"
    )


def load_validator_performance(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the landed validator rewards past the index cursor; return the appended rows."""
    return load_validators(
        spark, data_dir, output_dir=output_dir, table_name="validator_performance"
    )


def upsert_validator_info(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    extra_fields: str | None = None,
) -> DataFrame:
    """Refresh the validator records to one per validator; return their main columns and each one's action."""
    merged = validators.merge_validator_info(
        *_open_warehouse(spark, data_dir, output_dir), extra_fields
    )
    return merged.select(
        "validatorindex", "pubkey", "status", "balance", "lastattestationslot", "action"
    )


def backfill_validator_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    extra_fields: str | None = None,
) -> DataFrame:
    """Append the landed rewards of all validators that the table lacks; return the appended rows."""
    return validators.backfill_validators(
        *_open_warehouse(spark, data_dir, output_dir),
        "validator_performance",
        extra_fields,
    )


def validator_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests of 100 indices that each validator table needs to catch up with the deposits."""
    expected = validators.funded_key_count(read_deposits(spark, data_dir))

    def pages(name: str) -> DataFrame:
        to_fetch = validators.pages_to_fetch(
            read_table(spark, data_dir, name), expected
        )
        return to_fetch.select(F.lit(name).alias("table_name"), "*")

    return union_all(pages(feed.name) for feed in feeds.VALIDATOR_FEEDS)


def load_deposits(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database_url: str | None = None,
) -> DataFrame:
    """Append both deposit feeds to their tables, each past its own cursor; return the appended rows."""
    target, responses = _open_target(spark, data_dir, output_dir, database_url)
    jobs = {
        feed.name: partial(results.append_deposits, target, responses, feed)
        for feed in feeds.DEPOSIT_FEEDS
    }
    appended = run_concurrently(spark, jobs)
    return union_all(
        written.rows.select(F.lit(name).alias("feed"), "*")
        for name, written in appended.items()
    )


def load_routed_results(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed_names: str = results.ALL_RESULT_FEEDS,
    extra_fields: str | None = None,
) -> DataFrame:
    """Append or replace the tables of a comma-separated list of saved-query feeds; return the counts."""
    reports = results.route_results(
        *_open_warehouse(spark, data_dir, output_dir), feed_names, extra_fields
    )
    schema = build_schema(
        feed=STRING, mode=STRING, rows_before=LONG, rows_written=LONG, rows_after=LONG
    )
    return create_report_df(spark, reports, schema)


def load_all_fields(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store every field of every feed, in tables that widen as needed; return what has arrived since when."""
    warehouse, responses = _open_warehouse(spark, data_dir, output_dir)
    all_fields.append_all_fields(warehouse, responses)
    return all_fields.build_field_report(warehouse)


def load_into_database(
    spark: SparkSession,
    data_dir: str,
    *,
    database_url: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run all feed loads against a database; return the row counts, cursors and totals that it then has.

    A table that the database lacks starts as that of ``data_dir``. Without ``database_url`` the job is
    a trial run against a new embedded database.
    """
    history, responses = _open_warehouse(spark, data_dir, None)
    history.require(*FEED_TABLES)
    with (
        nullcontext(Database(spark, database_url))
        if database_url
        else Database.for_trial(spark)
    ) as database:
        reports = load_database(database, history, responses, as_of)
    schema = build_schema(
        feed=STRING,
        rows_before=LONG,
        rows_after=LONG,
        cursor_after=LONG,
        control_total=TOTAL,
    )
    return create_report_df(spark, reports, schema)


def replace_depositor_info(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replace the depositor totals with the newest complete result; return the table."""
    warehouse, responses = _open_warehouse(spark, data_dir, output_dir)
    results.replace_result(warehouse, responses, feeds.DEPOSITOR_INFO)
    return results.result_table(warehouse, feeds.DEPOSITOR_INFO).read()


def enrich_ip_asn(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the network operator of every current peer's address; return the addresses and operators."""
    warehouse, documents = _open_warehouse(spark, data_dir, output_dir, "peers")
    asn_ranges = read_table(spark, data_dir, "asn_ranges")
    networks = enrichment.replace_peer_networks(
        warehouse, current_peers(documents), asn_ranges
    )
    return networks.rows.select("ip", "asn", "asn_name")


def fill_client_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Cache the execution client of every new peer address that has a page; return the appended rows."""
    warehouse, pages = _open_warehouse(spark, data_dir, output_dir, "node_pages")
    current = current_peers(read_table(spark, data_dir, "peers"))
    return enrichment.cache_new_clients(warehouse, current, pages, as_of).rows


def retry_client_misses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Repair cached misses from pages that were fetched later; return the replacement rows."""
    return enrichment.backfill_lookup_misses(
        *_open_warehouse(spark, data_dir, output_dir, "node_pages")
    )


def unmapped_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address of every current peer that the lookup cache is certain not to have."""
    documents, lookups = read_tables(spark, data_dir, "peers", "client_lookups")
    return not_in(current_peers(documents).select("ip"), lookups, "ip")


def next_lookup_batch(
    spark: SparkSession, data_dir: str, *, size: int = enrichment.LOOKUP_BATCH_SIZE
) -> DataFrame:
    """The next peer addresses whose pages should be fetched."""
    documents, lookups, pages = read_tables(
        spark, data_dir, "peers", "client_lookups", "node_pages"
    )
    return enrichment.get_lookup_batch(current_peers(documents), lookups, pages, size)


def high_water_marks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Where each incremental load stands, and where its next run starts."""
    warehouse, documents = _open_warehouse(spark, data_dir, output_dir, "peers")
    cursors = {
        "block_proposals": SLOT_CURSOR,
        "validator_info": INDEX_CURSOR,
        "validator_performance": INDEX_CURSOR,
        "deposits": BLOCK_CURSOR,
    }
    marks = [
        cursor.report(warehouse.table(name).read(), name)
        for name, cursor in cursors.items()
    ]
    return union_all(
        [*marks, PEER_CURSOR.report(documents.filter("is_connectable"), "peers")]
    )
