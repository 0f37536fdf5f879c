"""Entity resolution for depositor addresses, based on shared withdrawal credentials.

Depositors and credentials form a bipartite graph, so a credential shared by n depositors needs
n edges rather than one per pair of depositors. Deposits must already be normalised.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.operators.graph import (
    ContractedGraph,
    connected_components,
    contract_graph,
    find_nearest_sources,
)
from stakelens.operators.joins import lookup_join
from stakelens.sources.folders import snapshot
from stakelens.staging.deposits import get_primary_labels, with_label

# The normalised form of an empty or truncated identifier.
EMPTY_IDENTIFIER = "0x"


class CredentialGraph(NamedTuple):
    """All ``depositors``, and the edges (``links``) connecting them to shared credentials."""

    depositors: DataFrame
    links: ContractedGraph


def _is_depositor() -> Column:
    return F.col("node").startswith("0x")


def _extract_depositors_and_edges(deposits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct depositors and the edges from each depositor ``a`` to its shared credentials ``b``.

    Deposits are scanned once. Credentials are prefixed so their node ids cannot collide with depositor addresses.
    """
    credential = F.concat(
        F.lit("c"), F.nullif("withdrawal_credential", F.lit(EMPTY_IDENTIFIER))
    )
    edges = deposits.filter(F.col("depositor").isNotNull()).select(
        F.col("depositor").alias("a"), credential.alias("b")
    )
    edges = snapshot(edges.distinct()).rows
    shared_credentials = edges.groupBy("b").count().filter(F.col("count") > 1)
    return edges.select(F.col("a").alias("depositor")).distinct(), lookup_join(
        edges, shared_credentials, "b", "left_semi"
    )


def build_credential_graph(deposits: DataFrame) -> CredentialGraph:
    """Build and materialise the graph. Pass it as ``graph`` to reuse it for clustering and label propagation."""
    depositors, edges = _extract_depositors_and_edges(deposits)
    return CredentialGraph(depositors, contract_graph(edges))


def find_owner_clusters(
    deposits: DataFrame, graph: CredentialGraph | None = None
) -> DataFrame:
    """Cluster depositors linked by shared credentials, using the smallest address as the cluster id."""
    depositors, contracted_graph = graph or build_credential_graph(deposits)
    components = connected_components(contracted_graph)
    members = components.filter(_is_depositor()).withColumnRenamed("node", "depositor")
    clusters = members.groupBy("component").agg(
        F.min("depositor").alias("smallest"), F.count("*").alias("size")
    )
    return depositors.join(
        lookup_join(members, clusters, "component", "inner"), "depositor", "left"
    ).select(
        "depositor",
        F.coalesce("smallest", "depositor").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def propagate_depositor_labels(
    deposits: DataFrame, labels: DataFrame, graph: CredentialGraph | None = None
) -> DataFrame:
    """Assign each depositor the ``label`` of the nearest labelled depositor, ``hops`` shared credentials away.

    Ties are broken by the smallest label. Both columns are null if no labelled depositor is reachable.
    """
    sources = (
        get_primary_labels(labels)
        .withColumnRenamed("depositor", "node")
        .filter(_is_depositor())
    )
    depositors, contracted_graph = graph or build_credential_graph(deposits)
    nearest_sources = find_nearest_sources(contracted_graph, sources)
    hops = (F.col("distance") / 2).cast("int")
    labelled = nearest_sources.select(
        F.col("node").alias("depositor"), "label", hops.alias("hops")
    )
    return depositors.join(labelled, "depositor", "left")


def resolve_owner_labels(deposits: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each depositor's ``label``, falling back to the smallest label in its cluster, then the cluster id."""
    members = snapshot(with_label(find_owner_clusters(deposits), labels)).rows
    cluster_labels = members.groupBy("cluster_id").agg(
        F.min("label").alias("cluster_label")
    )
    resolved_label = F.coalesce("label", "cluster_label", "cluster_id")
    return lookup_join(members, cluster_labels, "cluster_id").select(
        "depositor", resolved_label.alias("label")
    )
