"""Node hosting, geography, release adoption and churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.ip import ipv4_subnet
from stakelens.functions.text import release_numbers, format_release_version
from stakelens.operators.joins import count_occurrences
from stakelens.operators.picks import argmax
from stakelens.operators.ranking import global_time_window
from stakelens.operators.sequences import find_streaks
from stakelens.staging.peers import current_peers, with_hosting_provider

UNKNOWN_LOCATION = "Unknown"
HOSTING_NETWORK = "hosting"
DENSE_SUBNET_MIN_NODES = 5


def compute_provider_concentration(peer_networks: DataFrame) -> DataFrame:
    """Find each consensus client's top provider and the minimum number of providers hosting over half its nodes."""
    provider_col = "hosting_provider_name"
    node_count = F.col("nodes")
    operator_counts = with_hosting_provider(
        count_occurrences(peer_networks.select("consensus_client", "asn_name"), "nodes")
    )
    by_provider = operator_counts.filter(F.col("asn_name").isNotNull()).groupBy(
        "consensus_client", provider_col
    )

    # Each client's window partition has one row per provider, so it is bounded by the fixed-size operator registry.
    client_window = Window.partitionBy("consensus_client")
    preceding_total = (
        F.sum(node_count).over(client_window.orderBy(node_count.desc(), provider_col))
        - node_count
    )
    return (
        by_provider.agg(F.sum(node_count).alias("nodes"))
        .withColumn(
            "needed", preceding_total * 2 <= F.sum(node_count).over(client_window)
        )
        .groupBy("consensus_client")
        .agg(
            F.sum(node_count).alias("nodes"),
            F.count("*").alias("providers"),
            argmax(provider_col, node_count).alias("top_provider"),
            (F.max(node_count) / F.sum(node_count)).alias("top_share"),
            F.count_if("needed").alias("providers_for_half"),
        )
    )


def aggregate_by_location(peer_records: DataFrame) -> DataFrame:
    """Roll up counts of current peers, distinct IPs, synced peers and hosted peers by city, country and world."""
    location_cols = [
        F.coalesce(f"geo_location.{name}", F.lit(UNKNOWN_LOCATION)).alias(name)
        for name in ("country", "city")
    ]
    is_hosted = (F.col("geo_location.asn.type") == HOSTING_NETWORK).alias("hosted")
    level = (
        F.when(F.grouping("country") == 1, "world")
        .when(F.grouping("city") == 1, "country")
        .otherwise("city")
    )
    return (
        current_peers(
            peer_records,
            [*location_cols, F.col("sync.status").alias("synced"), is_hosted],
        )
        .rollup("country", "city")
        .agg(
            level.alias("level"),
            F.count("*").alias("nodes"),
            F.count_distinct("ip").alias("addresses"),
            F.count_if("synced").alias("synced"),
            F.count_if("hosted").alias("hosted"),
        )
        .select("level", "country", "city", "nodes", "addresses", "synced", "hosted")
    )


def find_dense_subnets(
    peers: DataFrame, min_nodes: int = DENSE_SUBNET_MIN_NODES
) -> DataFrame:
    """Find IPv4 /24 subnets with at least ``min_nodes`` current peers, and the IP with the most nodes in each."""
    node_count = F.col("nodes")
    peer_subnets = peers.select(
        ipv4_subnet(F.col("ip")).alias("subnet"), "ip", "consensus_client"
    )
    # Each row aggregates either one IP or one client within a subnet; the other column is null.
    grouped_counts = (
        peer_subnets.filter(F.col("subnet").isNotNull())
        .groupingSets(
            [["subnet", "ip"], ["subnet", "consensus_client"]], *peer_subnets.columns
        )
        .agg(F.count("*").alias("nodes"))
        .withColumn("nodes", F.when(F.col("ip").isNotNull(), node_count).otherwise(0))
    )
    subnets = grouped_counts.groupBy("subnet").agg(
        F.sum(node_count).alias("nodes"),
        F.count("ip").alias("addresses"),
        F.count("consensus_client").alias("clients"),
        argmax("ip", node_count).alias("busiest_ip"),
        F.max(node_count).alias("busiest_nodes"),
    )
    return subnets.filter(node_count >= min_nodes)


def _get_node_snapshots(peer_records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per node and export. Records that share both keys are assumed to be exact duplicates."""
    user_agent_cols = [
        F.col("user_agent.name").alias("client"),
        F.col("user_agent.version").alias("version"),
    ]
    return peer_records.select(
        "node_id", "exported_at", *extra_cols, *user_agent_cols
    ).distinct()


def compute_release_adoption(peer_records: DataFrame) -> DataFrame:
    """Count the connectable nodes running the latest release seen so far, per export and client."""
    node_count = F.col("nodes")
    release = F.col("release")
    node_snapshots = _get_node_snapshots(
        peer_records.filter(
            F.col("is_connectable") & F.col("user_agent.name").isNotNull()
        )
    )
    releases = node_snapshots.select(
        "exported_at", "client", release_numbers(F.col("version")).alias("release")
    )
    export_stats = (
        count_occurrences(releases, "nodes")
        .groupBy("exported_at", "client")
        .agg(
            F.sum(node_count).alias("nodes"),
            F.max(F.struct(release, node_count)).alias("highest"),
            F.sum(F.when(release.isNull(), node_count).otherwise(0)).alias(
                "unreadable"
            ),
        )
        .withColumn(
            "newest",
            F.max("highest.release").over(
                Window.partitionBy("client").orderBy("exported_at")
            ),
        )
    )
    up_to_date_count = F.when(
        F.col("highest.release") == F.col("newest"), F.col("highest.nodes")
    ).otherwise(0)
    return export_stats.select(
        "exported_at",
        "client",
        "nodes",
        format_release_version(F.col("newest")).alias("newest_version"),
        up_to_date_count.alias("on_newest"),
        "unreadable",
        (up_to_date_count / node_count).alias("newest_share"),
    )


def compute_churn(peer_records: DataFrame) -> DataFrame:
    """Count new, retained, returning and departed connectable nodes per export."""
    exported_at = F.col("exported_at")
    present = F.col("present")
    last_seen_at = F.col("seen_before")
    preceding_window = (
        Window.partitionBy("node_id")
        .orderBy(exported_at)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = (
        peer_records.groupBy("node_id", exported_at)
        .agg(F.bool_or("is_connectable").alias("present"))
        .withColumn(
            "seen_before", F.max(F.when(present, exported_at)).over(preceding_window)
        )
        .groupBy(exported_at, last_seen_at)
        .agg(F.count_if(present).alias("nodes"))
    )
    # ``seen_before`` is never later than the previous export, so only its latest group can hold retained nodes.
    export_stats = transitions.groupBy(exported_at).agg(
        F.sum("nodes").alias("present"),
        F.sum(F.when(last_seen_at.isNull(), F.col("nodes")).otherwise(0)).alias(
            "joined"
        ),
        F.max(F.struct(last_seen_at, "nodes")).alias("freshest"),
    )
    export_window = global_time_window("exported_at")
    retained = F.when(
        F.col("freshest.seen_before") == F.lag(exported_at).over(export_window),
        F.col("freshest.nodes"),
    ).otherwise(0)
    return export_stats.select(
        exported_at,
        present,
        "joined",
        retained.alias("stayed"),
        (present - F.col("joined") - retained).alias("returned"),
        (F.lag(present, default=0).over(export_window) - retained).alias("departed"),
    )


def build_state_history(peer_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each node's IP address, client and version across exports."""
    tracked_cols = ["ip", "client", "version"]
    return find_streaks(
        _get_node_snapshots(peer_records, "ip"),
        "node_id",
        "exported_at",
        tracked_cols,
        chunk_width=None,
    ).select(
        "node_id",
        F.col("first").alias("valid_from"),
        F.col("next").alias("valid_to"),
        *tracked_cols,
        F.col("length").alias("exports"),
    )
