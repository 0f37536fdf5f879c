"""End-to-end pipeline from landed responses, exports and pages to the dashboard."""

from datetime import datetime
from functools import partial

from stakelens.loads.blocks import append_blocks
from stakelens.loads.enrichment import cache_new_clients, replace_peer_networks
from stakelens.loads.results import load_results
from stakelens.loads.validators import append_validators
from stakelens.plans.rebuild import (
    LOADED_TABLES,
    EXTERNAL_INPUT_TABLES,
    write_dashboard,
    write_staging,
)
from stakelens.session import run_concurrently
from stakelens.sources.feeds import FEEDS, RESULT_FEEDS, partition_by_feed
from stakelens.sources.folders import Written
from stakelens.sources.warehouse import Warehouse
from stakelens.staging.peers import current_peers

CURRENT_PEERS_TABLE = "current_peers"


def load_feeds(warehouse: Warehouse, as_of: datetime) -> None:
    """Load all feeds concurrently from a single scan of the landed responses."""
    responses = partition_by_feed(warehouse.table("feed_responses").read(), FEEDS)
    loads = {
        "blocks": partial(append_blocks, warehouse, responses, as_of),
        "validator_info": partial(
            append_validators, warehouse, responses, "validator_info"
        ),
        "validator_performance": partial(
            append_validators, warehouse, responses, "validator_performance"
        ),
        "results": partial(load_results, warehouse, responses, RESULT_FEEDS),
    }
    run_concurrently(warehouse.spark, loads)


def refresh(warehouse: Warehouse, as_of: datetime) -> dict[str, Written]:
    """Run the loads, then enrichment and staging, then write and return the dashboard tables.

    The feed and node pipelines are independent, so they run concurrently.

    Every load resumes from its table's current contents, so an interrupted job can simply be
    rerun. With the same run id it also skips completed tables. A missing input table fails the
    job before it writes anything; bootstrap a new dashboard from empty tables.
    """
    warehouse.require(
        "feed_responses", "node_pages", *EXTERNAL_INPUT_TABLES, *LOADED_TABLES
    )
    raw_peers, pages, asn_ranges = warehouse.read("peers", "node_pages", "asn_ranges")

    def stage_feeds() -> dict[str, Written]:
        load_feeds(warehouse, as_of)
        return write_staging(warehouse)

    def load_nodes() -> Written:
        peers = (
            warehouse.table(CURRENT_PEERS_TABLE).replace(current_peers(raw_peers)).rows
        )
        enrichments = {
            "clients": partial(cache_new_clients, warehouse, peers, pages, as_of),
            "networks": partial(replace_peer_networks, warehouse, peers, asn_ranges),
        }
        return run_concurrently(warehouse.spark, enrichments)["networks"]

    staging, networks = run_concurrently(
        warehouse.spark, {"feeds": stage_feeds, "nodes": load_nodes}
    ).values()
    return write_dashboard(warehouse, staging, networks.rows, as_of)
