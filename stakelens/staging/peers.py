"""Select current peers, flatten peer documents, and look up network operators and execution clients."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.evaluation import with_pushdown_barrier
from stakelens.functions.hosting import hosting_provider, normalise_operator_name
from stakelens.functions.html import extract_key_value_rows, get_last_value
from stakelens.functions.text import yes_no
from stakelens.functions.utc import load_timestamp, second_to_text
from stakelens.operators.picks import last_per_key
from stakelens.operators.prefix_match import with_longest_prefix

# Keys in a node page's HTML table that identify the execution client.
CLIENT_ID_KEY = "Client id"
CLIENT_NAME_KEY = "Client"

# Sentinel stored in the lookup cache when an IP address's page lists no client.
LOOKUP_MISS = ""


def current_peers(
    documents: DataFrame, fields: Sequence[str | Column] = ()
) -> DataFrame:
    """Return one row for each node that was connectable in its latest export.

    The result has ``node_id``, ``ip``, ``consensus_client`` and the requested ``fields`` of that
    document. Only these are read and shuffled.
    """
    current_peers = last_per_key(documents, ["node_id"], ["exported_at"]).filter(
        "is_connectable"
    )
    return current_peers.select(
        "node_id", "ip", F.col("user_agent.name").alias("consensus_client"), *fields
    )


def flatten_peer_documents(
    documents: DataFrame, as_of: datetime, extra_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Flatten nested peer documents to the peer table schema, followed by any ``extra_columns``."""
    return documents.select(
        "node_id",
        "pubkey",
        "ip",
        "tcp_port",
        "udp_port",
        "user_agent_raw",
        "score",
        yes_no(F.col("is_connectable")).alias("is_connectable"),
        second_to_text(F.col("last_connected")).alias("nw_last_connected"),
        second_to_text(F.col("last_updated")).alias("nw_last_updated"),
        *_prefix_struct_fields("user_agent", "user_agent", "name", "version", "os"),
        *_prefix_struct_fields(
            "geo_location.asn", "geo_location", "name", "domain", "type"
        ),
        *_prefix_struct_fields(
            "geo_location",
            "geo_location",
            "country",
            "state",
            "city",
            "latitude",
            "longitude",
        ),
        yes_no(F.col("sync.status")).alias("sync_status"),
        load_timestamp(as_of),
        *extra_columns,
    )


def _prefix_struct_fields(struct: str, prefix: str, *fields: str) -> list[Column]:
    return [F.col(f"{struct}.{field}").alias(f"{prefix}_{field}") for field in fields]


def get_network_operators(asn_ranges: DataFrame) -> DataFrame:
    """Return each ``network`` with its operator's ``asn`` and normalized ``asn_name``."""
    return asn_ranges.select(
        "network",
        F.col("autonomous_system_number").alias("asn"),
        normalise_operator_name(F.col("autonomous_system_organization")).alias(
            "asn_name"
        ),
    )


def with_network_operator(peers: DataFrame, asn_ranges: DataFrame) -> DataFrame:
    """Add ``asn`` and ``asn_name`` by longest prefix match on each row's ``ip``.

    Both are null if the address is invalid or unmatched, or if the matched network has no name.
    """
    enriched_peers = with_longest_prefix(
        peers, "ip", get_network_operators(asn_ranges), "network"
    )
    return enriched_peers.withColumn(
        "asn", F.when(F.col("asn_name").isNotNull(), F.col("asn"))
    ).drop("network")


def with_hosting_provider(df: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Add ``hosting_provider_name``, derived from each row's ``asn_name``."""
    return df.withColumn(
        "hosting_provider_name", hosting_provider(F.col("asn_name"), case_sensitive)
    )


def node_clients(pages: DataFrame) -> DataFrame:
    """Parse ``client_id`` and ``client_name`` from each page, keeping its ``ip`` and ``fetched_at``.

    Both are ``LOOKUP_MISS`` unless the page's first table is complete, has two columns and contains
    both keys. A key with an empty value yields null. Parsing needs no shuffle.
    """
    pairs = F.col("pairs")
    parsed_pages = pages.select(
        "ip", "fetched_at", extract_key_value_rows(F.col("html")).alias("pairs")
    ).select(
        "ip",
        "fetched_at",
        F.forall(pairs, lambda pair: pair.isNotNull()).alias("two_columns"),
        get_last_value(pairs, CLIENT_ID_KEY).alias("client_id"),
        get_last_value(pairs, CLIENT_NAME_KEY).alias("client_name"),
    )
    has_client = (
        F.col("two_columns")
        & F.col("client_id").isNotNull()
        & F.col("client_name").isNotNull()
    )

    def resolve_client_field(name: str) -> Column:
        return (
            F.when(has_client, F.nullif(name, F.lit("")))
            .otherwise(LOOKUP_MISS)
            .alias(name)
        )

    client = with_pushdown_barrier(
        F.struct(resolve_client_field("client_id"), resolve_client_field("client_name"))
    )
    return parsed_pages.withColumn("client", client).select(
        "ip", "fetched_at", "client.*"
    )
