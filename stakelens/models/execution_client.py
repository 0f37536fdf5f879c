"""Predict the execution client of an IP address from crawled peer metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.models.classifier import Predictions, build_categorical_feature, classify
from stakelens.operators.joins import count_occurrences
from stakelens.operators.picks import last_per_key
from stakelens.sources.warehouse import Warehouse
from stakelens.staging.peers import LOOKUP_MISS, current_peers

PREDICTIONS_TABLE = "predicted_execution_clients"


def build_address_features(documents: DataFrame) -> DataFrame:
    """Return the most frequent combination of peer features for each current IP address.

    Features are crossed because the execution client paired with a consensus client depends on the
    network type and operating system. Default ports are multiples of 1000; any other port is custom.
    """
    client = F.lower(F.trim("user_agent.name"))
    os_col = "user_agent.os"
    network_col = "geo_location.asn.type"
    port = F.col("tcp_port")
    features = {
        "client_network": build_categorical_feature(client, network_col),
        "client_system": build_categorical_feature(client, os_col),
        "system_network": build_categorical_feature(os_col, network_col),
        "ports": build_categorical_feature(
            F.when(port % 1000 == 0, port), port == F.col("udp_port")
        ),
    }
    peers = current_peers(
        documents, [feature.alias(name) for name, feature in features.items()]
    )
    feature_counts = count_occurrences(
        peers.filter(F.col("ip").isNotNull()).select("ip", *features), "peers"
    )
    return last_per_key(feature_counts, ["ip"], ["peers", *features]).drop("peers")


def predict_clients(
    warehouse: Warehouse, documents: DataFrame, lookups: DataFrame
) -> Predictions:
    """Train on successful lookups and predict execution clients. IPs ending in 0 or 5 are the holdout set."""
    labels = (
        lookups.filter(F.col("client_name") != LOOKUP_MISS)
        .groupBy("ip")
        .agg(F.min("client_name").alias("known"))
    )
    examples = build_address_features(documents).join(labels, "ip", "left")
    return classify(
        examples, "ip", F.col("ip").rlike(r"[05]\z"), warehouse.table(PREDICTIONS_TABLE)
    )


def count_imputed_client_pairs(
    documents: DataFrame, predictions: Predictions
) -> DataFrame:
    """Count current peers by consensus and execution client, imputing missing lookups with predictions.

    Each peer is counted once, in either ``known_nodes`` or ``predicted_nodes``. Peers without an IP
    address are in neither, and are counted under a null execution client.
    """
    peer_counts = count_occurrences(
        current_peers(documents).select("ip", "consensus_client"), "nodes"
    )

    def count_nodes_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("nodes")).otherwise(0))

    return (
        peer_counts.join(predictions.rows, "ip", "left")
        .groupBy(
            "consensus_client",
            F.coalesce("known", "predicted").alias("execution_client"),
        )
        .agg(
            F.sum("nodes").alias("nodes"),
            count_nodes_if(F.isnotnull("known")).alias("known_nodes"),
            count_nodes_if(F.isnull("known") & F.isnotnull("predicted")).alias(
                "predicted_nodes"
            ),
        )
    )
