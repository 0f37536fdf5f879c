"""Dashboard marts for network nodes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.utc import load_timestamp
from stakelens.operators.joins import count_occurrences
from stakelens.operators.picks import last_per_key
from stakelens.staging.peers import with_hosting_provider


def client_info(
    peers: DataFrame, lookups: DataFrame, as_of: datetime, count_once: bool = False
) -> DataFrame:
    """Count current peers by consensus client and execution client.

    The execution client is null for an IP that was never looked up and ``''`` for a lookup miss.
    A peer is counted once per lookup of its IP; with ``count_once``, only the latest lookup is used.
    """
    if count_once:
        lookups = last_per_key(lookups, ["ip"], ["last_updated", "client_name"])
    node_counts = count_occurrences(peers.select("ip", "consensus_client"), "nodes")
    lookup_counts = count_occurrences(
        lookups.select("ip", F.col("client_name").alias("execution_client")), "lookups"
    )
    return (
        node_counts.join(lookup_counts, "ip", "left")
        .groupBy("consensus_client", "execution_client")
        .agg(
            F.sum(F.col("nodes") * F.coalesce("lookups", F.lit(1))).alias(
                "total_nodes"
            ),
            load_timestamp(as_of),
        )
    )


def consensus_hosting_info(
    peer_networks: DataFrame, as_of: datetime, count_once: bool = False
) -> DataFrame:
    """Count current peers, already enriched with ``asn_name``, by consensus client and hosting provider.

    Each peer is weighted by the number of peers on its IP, including itself, so k peers sharing an IP
    contribute k * k. With ``count_once`` they contribute k.
    """
    peers_with_ip = peer_networks.filter(F.col("ip").isNotNull())
    node_counts = count_occurrences(
        peers_with_ip.select("ip", "consensus_client", "asn_name"), "nodes"
    )
    weight = F.lit(1) if count_once else F.sum("nodes").over(Window.partitionBy("ip"))
    return (
        with_hosting_provider(
            node_counts.withColumn("weighted", F.col("nodes") * weight)
        )
        .groupBy("consensus_client", "hosting_provider_name")
        .agg(F.sum("weighted").alias("total_nodes"), load_timestamp(as_of))
    )
