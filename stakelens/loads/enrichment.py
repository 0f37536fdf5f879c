"""Enrich peers with their network operator and execution client."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.utc import load_timestamp
from stakelens.operators.joins import semi_join, unseen, anti_join
from stakelens.operators.picks import first_per_key, last_per_key
from stakelens.sources.folders import Written, snapshot
from stakelens.sources.warehouse import Warehouse
from stakelens.staging.peers import LOOKUP_MISS, node_clients, with_network_operator

log = logging.getLogger(__name__)

CACHE_TABLE = "client_lookups"
NETWORKS_TABLE = "peer_networks"

# Number of node pages the fetcher requests per run.
LOOKUP_BATCH_SIZE = 150


def replace_peer_networks(
    warehouse: Warehouse, peers: DataFrame, asn_ranges: DataFrame
) -> Written:
    """Overwrite the networks table with the current peers and the ``asn`` and ``asn_name`` of their IPs."""
    return warehouse.table(NETWORKS_TABLE).replace(
        with_network_operator(peers, asn_ranges), resolved=F.count("asn")
    )


def get_pending_addresses(peers: DataFrame, *known: DataFrame) -> DataFrame:
    """Return the distinct non-null ``ip`` values of ``peers`` that aren't in any ``known`` table."""
    return unseen(peers.select("ip").dropna(), *known)


def get_lookup_batch(
    peers: DataFrame,
    lookups: DataFrame,
    pages: DataFrame,
    size: int = LOOKUP_BATCH_SIZE,
) -> DataFrame:
    """Return the first ``size`` uncached, unfetched peer IPs in ascending order, with their ``position``."""
    batch = get_pending_addresses(peers, lookups, pages).orderBy("ip").limit(size)
    return batch.select(
        F.row_number().over(Window.orderBy("ip")).alias("position"), "ip"
    )


def cache_new_clients(
    warehouse: Warehouse,
    peers: DataFrame,
    pages: DataFrame,
    as_of: datetime,
    known: DataFrame | None = None,
) -> Written:
    """Parse the client from the earliest page of each pending peer IP and append it to the lookup cache.

    Misses are cached too, to avoid refetching. An IP without a page stays pending. The metrics
    report the number of ``pending`` IPs and of clients ``found``. Callers that have already read
    the cache rows for these peers can pass them as ``known``.
    """
    cache = warehouse.table(CACHE_TABLE)
    known = cache.read_before_run() if known is None else known
    pending = snapshot(get_pending_addresses(peers, known))
    first_pages = first_per_key(
        semi_join(pages, pending.rows, "ip"), ["ip"], ["fetched_at"]
    )
    new_lookups = node_clients(first_pages).select(
        "ip", "client_id", "client_name", load_timestamp(as_of)
    )
    write_result = cache.append(
        new_lookups, found=F.count_if(F.col("client_name") != LOOKUP_MISS)
    )
    metrics = {**write_result.metrics, "pending": pending.count}
    log.info(
        "%(pending)d addresses were pending, and %(found)d clients were found", metrics
    )
    return Written(write_result.rows, metrics)


def backfill_lookup_misses(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Backfill each cached IP that has no client from its latest page that identifies one.

    Only pages fetched after the IP's last lookup qualify. The new row replaces all cached rows for
    that IP. Returns the replacement rows.
    """
    table = warehouse.table(CACHE_TABLE)
    cache = table.read()
    has_client = F.col("client_name") != LOOKUP_MISS
    misses = snapshot(
        cache.groupBy("ip")
        .agg(
            F.max("last_updated").alias("looked_up_at"),
            F.count_if(has_client).alias("hits"),
        )
        .filter(F.col("hits") == 0)
    )
    hits = node_clients(semi_join(pages, misses.rows, "ip")).filter(has_client)
    updates = snapshot(
        last_per_key(hits, ["ip"], ["fetched_at"])
        .join(misses.rows, "ip")
        .filter(F.col("fetched_at") > F.col("looked_up_at"))
        .select(
            "ip", "client_id", "client_name", F.col("fetched_at").alias("last_updated")
        )
    )
    if updates.count:
        table.replace(anti_join(cache, updates.rows, "ip").unionByName(updates.rows))
    return updates.rows
