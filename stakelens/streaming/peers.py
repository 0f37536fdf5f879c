"""Update peers, their network operators and their execution clients as exports arrive.

Each batch enriches and upserts only its own nodes. The tables keep each node's latest export,
regardless of arrival order. Unconnectable nodes are retained so that a late-arriving older export
cannot overwrite them.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stakelens.loads.enrichment import CACHE_TABLE, cache_new_clients
from stakelens.operators.joins import lookup_join, semi_join
from stakelens.operators.picks import last_per_key
from stakelens.session import run_concurrently
from stakelens.sources.folders import snapshot
from stakelens.sources.schemas import (
    BOOLEAN,
    LONG,
    PEER_DOCUMENT,
    STRING,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from stakelens.sources.warehouse import Warehouse
from stakelens.staging.peers import with_network_operator
from stakelens.streaming.batches import KeyedTable, build_batch_writer


def _build_node_keyed_table(name: str, schema: StructType) -> KeyedTable:
    return KeyedTable(name, ["node_id"], schema, newest_by=["exported_at"])


_NODE_SCHEMA = build_schema(
    exported_at=TIMESTAMP,
    is_connectable=BOOLEAN,
    node_id=STRING,
    ip=STRING,
    consensus_client=STRING,
)

DOCUMENTS = _build_node_keyed_table("newest_peer_documents", PEER_DOCUMENT)
NETWORKS = _build_node_keyed_table(
    "live_peer_networks", extend_schema(_NODE_SCHEMA, asn=LONG, asn_name=STRING)
)
ENRICHED = _build_node_keyed_table(
    "live_peers", extend_schema(NETWORKS.schema, execution_client=STRING)
)


def live_peers(warehouse: Warehouse) -> DataFrame:
    """Read the currently connectable peers with their network operator, consensus client and execution client."""
    return (
        ENRICHED.read(warehouse)
        .filter("is_connectable")
        .drop("exported_at", "is_connectable")
    )


def _refresh_peers(as_of: datetime, warehouse: Warehouse, batch: DataFrame) -> None:
    upserted_documents = DOCUMENTS.upsert(
        warehouse, last_per_key(batch, ["node_id"], ["exported_at"])
    )
    nodes = upserted_documents.withColumn(
        "consensus_client", F.col("user_agent.name")
    ).select(_NODE_SCHEMA.names)
    pages, asn_ranges = warehouse.read("node_pages", "asn_ranges")

    def upsert_networks() -> DataFrame:
        return NETWORKS.upsert(warehouse, with_network_operator(nodes, asn_ranges))

    def resolve_clients() -> DataFrame:
        peers = nodes.filter("is_connectable")
        addresses = snapshot(peers.select("ip").distinct()).rows
        cached_clients = snapshot(
            semi_join(warehouse.table(CACHE_TABLE).read_before_run(), addresses, "ip")
        ).rows
        new_clients = cache_new_clients(
            warehouse, addresses, pages, as_of, cached_clients
        ).rows
        return (
            cached_clients.unionByName(new_clients)
            .groupBy("ip")
            .agg(F.max("client_name").alias("execution_client"))
        )

    networks, clients = run_concurrently(
        warehouse.spark, {"networks": upsert_networks, "clients": resolve_clients}
    ).values()
    ENRICHED.upsert(warehouse, lookup_join(networks, clients, "ip"))


def build_peer_stream(
    documents: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataStreamWriter:
    """Upsert each batch of exports into the peer tables, adding network operators and execution clients.

    Node pages, ASN ranges and the lookup cache are read from the warehouse. Changes to them take
    effect for a node with its next export.
    """
    warehouse.require("node_pages", "asn_ranges")
    return build_batch_writer(
        documents, warehouse, "peers", partial(_refresh_peers, as_of)
    )
