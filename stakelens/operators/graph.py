"""Connected components and multi-source shortest paths for undirected graphs of any size and diameter.

A graph is a DataFrame of distinct edges between ``a`` and ``b``, both strings or both integers.
Propagating values one hop per job would take as many jobs as the graph's diameter. Instead, edges
are partitioned into blocks regardless of component size or node degree, with at least one block per
core and at most about ``edges_per_task`` edges each. Each task traverses its whole block locally,
and shuffles exchange the results between blocks.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Hashable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.operators.joins import lookup_join
from stakelens.sources.folders import Written, snapshot

# Pickle this module by value so executors can run its two UDFs without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000


@dataclass(frozen=True)
class ContractedGraph:
    """A graph's materialised ``edges`` and the contractions (``merges``) that reduce each component to one node."""

    edges: Written
    block_size: int
    merges: list[DataFrame]


def _get_block_size(edges: Written, edges_per_task: int) -> int:
    num_cores = edges.rows.sparkSession.sparkContext.defaultParallelism
    return max(min(edges_per_task, edges.count // num_cores), 1)


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its group in ``mapping``, leaving unmapped nodes unchanged."""
    groups = mapping.select(F.col("node").alias(column), F.col("group").alias("merged"))
    return (
        lookup_join(rows, groups, column)
        .withColumn(column, F.coalesce("merged", column))
        .drop("merged")
    )


def _build_adjacency_list(edges: pd.DataFrame) -> dict[Hashable, list]:
    neighbours = defaultdict(list)
    for a, b in zip(edges["a"], edges["b"]):
        neighbours[a].append(b)
        neighbours[b].append(a)
    return neighbours


def _traverse_block(edges: pd.DataFrame) -> pd.DataFrame:
    """Traverse each component of a block depth-first from its lowest-ranked node, which becomes its ``group``."""
    unvisited = _build_adjacency_list(edges)
    visits = []
    sorted_edges = edges.sort_values("rank")
    for rank, root in zip(sorted_edges["rank"], sorted_edges["lower"]):
        stack = [root]
        while stack:
            if (node := stack.pop()) in unvisited:
                visits.append((node, rank, root, len(visits)))
                stack += unvisited.pop(node)
    return pd.DataFrame(visits, columns=["node", "rank", "group", "step"])


def _merge(edges: DataFrame, blocks: int, seed: int) -> DataFrame:
    """Map each ``node`` to its ``group``: the node with the lowest hash that it can reach within any block.

    ``step`` is its position in that block's traversal. ``disputed`` is true if blocks assigned it different groups.
    """
    salt = F.lit(seed)
    node_type = edges.schema["a"].dataType.simpleString()
    endpoints = [
        F.struct(F.xxhash64(salt, name).alias("rank"), F.col(name).alias("lower"))
        for name in ("a", "b")
    ]
    return (
        edges.withColumn("end", F.least(*endpoints))
        .select(
            "a",
            "b",
            "end.*",
            F.pmod(F.xxhash64(salt, "a", "b"), F.lit(blocks)).alias("block"),
        )
        .groupBy("block")
        .applyInPandas(
            _traverse_block,
            f"node {node_type}, rank long, group {node_type}, step long",
        )
        .groupBy("node")
        .agg(
            F.min(F.struct("rank", "group", "step")).alias("lowest"),
            (F.min("group") != F.max("group")).alias("disputed"),
        )
        .select("node", "lowest.group", "lowest.step", "disputed")
    )


def _compute_contractions(edges: Written, block_size: int) -> list[DataFrame]:
    """Return the node-to-group mappings that, applied in order, contract each component to one node.

    Each round uses a new hash and removes at least a quarter of the nodes on average (randomised
    contraction; Boegeholz, Brand and Todor, 2020). Iteration stops when all blocks agree on every node's group.
    """
    mappings = []
    while True:
        num_blocks = max(math.ceil(edges.count / block_size), 1)
        mapping = snapshot(
            _merge(edges.rows, num_blocks, seed=len(mappings)),
            disputed=F.count_if("disputed"),
        )
        mappings.append(mapping.rows.drop("disputed"))
        if not mapping.metrics["disputed"]:
            return mappings
        cross_edges = _relabel_nodes(
            _relabel_nodes(edges.rows, "a", mapping.rows), "b", mapping.rows
        ).where("a <> b")
        edges = snapshot(
            cross_edges.select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )


def contract_graph(
    edges: DataFrame | ContractedGraph, edges_per_task: int = EDGES_PER_TASK
) -> ContractedGraph:
    """Contract the graph. Pass the result as ``edges`` to either algorithm below to avoid repeating this step."""
    if isinstance(edges, ContractedGraph):
        return edges
    edge_snapshot = snapshot(edges)
    block_size = _get_block_size(edge_snapshot, edges_per_task)
    return ContractedGraph(
        edge_snapshot, block_size, _compute_contractions(edge_snapshot, block_size)
    )


def connected_components(
    edges: DataFrame | ContractedGraph, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return every ``node`` in the graph with an arbitrary ID for its connected ``component``."""
    *mappings, groups = contract_graph(edges, edges_per_task).merges
    for mapping in reversed(mappings):
        groups = _relabel_nodes(mapping, "group", groups)
    return snapshot(groups.select("node", F.col("group").alias("component"))).rows


def _partition_edges(graph: ContractedGraph) -> DataFrame:
    """Assign each edge to a ``block`` of about ``block_size`` nearby edges.

    Nodes are sorted by component, then by their traversal position in each contraction, starting with
    the last. This preserves locality within components and along segments of long paths.
    """
    sort_keys = None
    for mapping in reversed(graph.merges):
        group_key = F.array(F.xxhash64("group"))
        if sort_keys is not None:
            mapping = lookup_join(
                mapping, sort_keys.withColumnRenamed("node", "group"), "group"
            )
            group_key = F.coalesce("place", group_key)
        sort_keys = snapshot(
            mapping.select(
                "node", F.array_append(group_key, F.col("step")).alias("place")
            )
        ).rows
    keyed = lookup_join(graph.edges.rows, sort_keys.withColumnRenamed("node", "a"), "a")
    partitioned = keyed.repartitionByRange(
        max(math.ceil(graph.edges.count / graph.block_size), 1), "place", "a", "b"
    )
    return snapshot(
        partitioned.select("a", "b", F.spark_partition_id().alias("block"))
    ).rows


def _run_block_dijkstra(edges: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra within one block, seeded with the current distances and labels in ``starts``."""
    unvisited = _build_adjacency_list(edges)
    queue = list(zip(starts["distance"].tolist(), starts["label"], starts["node"]))
    heapify(queue)
    visits = []
    while queue:
        distance, label, node = heappop(queue)
        if node in unvisited:
            visits.append((node, distance, label))
            for neighbour in unvisited.pop(node):
                if neighbour in unvisited:
                    heappush(queue, (distance + 1, label, neighbour))
    return pd.DataFrame(visits, columns=["node", "distance", "label"])


def find_nearest_sources(
    edges: DataFrame | ContractedGraph,
    sources: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return every ``node`` that can reach a source, with the nearest source's ``distance`` in hops and ``label``.

    ``sources`` has one ``label`` per ``node``. Ties in distance are broken by the smallest label.
    Each iteration searches the blocks from the nodes that improved in the previous one, and the
    search ends when no boundary node (one shared by multiple blocks) has improved.
    """
    blocks = _partition_edges(contract_graph(edges, edges_per_task))
    block_nodes = snapshot(
        blocks.select("block", F.explode(F.array("a", "b")).alias("node")).distinct()
    ).rows
    boundary = snapshot(
        block_nodes.groupBy("node")
        .agg((F.count("*") > 1).alias("shared"))
        .where("shared")
    ).rows

    current = frontier = sources.select(
        "node", F.lit(0).cast("long").alias("distance"), "label"
    )
    while True:
        starts = block_nodes.join(frontier, "node").select(
            F.col("block").alias("start_block"), "node", "distance", "label"
        )
        reached = (
            blocks.groupBy("block")
            .cogroup(starts.groupBy("start_block"))
            .applyInPandas(
                _run_block_dijkstra, "node string, distance long, label string"
            )
        )
        candidates = current.withColumn("improved", F.lit(False)).unionByName(
            reached.withColumn("improved", F.lit(True))
        )
        best = candidates.groupBy("node").agg(
            F.min(F.struct("distance", "label", "improved")).alias("best")
        )
        is_frontier = F.col("improved") & F.col("shared")
        result = snapshot(
            best.select("node", "best.*").join(boundary, "node", "left"),
            fresh=F.count_if(is_frontier),
        )
        current = result.rows.drop("improved", "shared")
        if not result.metrics["fresh"]:
            return current
        frontier = result.rows.where(is_frontier)
