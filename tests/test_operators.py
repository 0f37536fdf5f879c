"""Test generic operators against brute force, with limits small enough to exercise every split and merge."""

import ipaddress
import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F

from stakelens.operators import graph as graph_operators
from stakelens.operators.graph import connected_components, find_nearest_sources
from stakelens.operators.joins import lookup_join, not_in
from stakelens.operators.picks import rows_at_extreme
from stakelens.operators.prefix_match import with_longest_prefix
from stakelens.operators.quantiles import QUARTILES, summarize_distribution
from stakelens.operators.ranking import with_global_rank
from stakelens.operators.sequences import (
    find_missing_ranges,
    find_streaks,
    with_previous,
)
from tests.support import assert_rows_equal, create_df, collect_rows, settings


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def generate_state_sequences(states: list) -> list[tuple]:
    rng = random.Random(3)
    sizes = {"hot": 300, "sparse": 12, "single": 1}
    return [
        (key, position, rng.choice(states))
        for key, size in sizes.items()
        for position in rng.sample(range(-50, 400), size)
    ]


def test_rows_at_extreme_keeps_ties_and_skips_nulls(spark):
    ties = [(1, 2, "a"), (1, 2, "a"), (1, 2, None)]
    input_df = create_df(
        spark, "k int, v int, x string", [*ties, (1, 1), (None, 3), (2, None)]
    )
    assert_rows_equal(rows_at_extreme(input_df, "k", "v", F.desc), ties)


@pytest.mark.parametrize(
    "other, expected",
    [(["a"], ["b", "b"]), (["a", None], []), ([], ["a", "b", "b", None])],
)
def test_not_in_treats_null_as_unknown(spark, other, expected):
    input_df, other = (
        create_df(spark, "k string", [(key,) for key in keys])
        for keys in (["a", "b", "b", None], other)
    )
    assert_rows_equal(not_in(input_df, other, "k"), [(key,) for key in expected])


def test_lookup_join_allows_aqe_skew_join_optimization(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(100_000).withColumn(
        "k", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    lookup_df = skewed_df.groupBy("k").count()

    def uses_skew_join(joined_df) -> bool:
        summary_df = joined_df.agg(F.sum("id"), F.sum("count"))
        summary_df.collect()
        return "skew=true" in summary_df._jdf.queryExecution().executedPlan().toString()

    with settings(spark, skew_join_conf):
        assert uses_skew_join(lookup_join(skewed_df, lookup_df, "k"))
        assert not uses_skew_join(skewed_df.join(lookup_df, "k", "left"))


@pytest.mark.parametrize("chunk_widths", [[1], [7], [1000], [4, 16, 64]])
def test_with_previous_crosses_chunk_boundaries(spark, chunk_widths):
    rows = generate_state_sequences(["a", "b", "c"])
    expected = [
        (key, position, state, previous_state)
        for key, entries in group_by_key(rows).items()
        for (_, previous_state), (position, state) in pairwise(
            [(None, None), *sorted(entries)]
        )
    ]
    actual_df = with_previous(
        create_df(spark, "k string, at long, s string", rows),
        ["k"],
        "at",
        "s",
        chunk_widths,
    )
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("chunk_width", [1, 2, 7, None])
def test_streaks_cross_chunk_boundaries(spark, chunk_width):
    rows = generate_state_sequences(["a"] * 6 + ["b", None])
    expected = []
    for key, entries in group_by_key(rows).items():
        streaks = [
            (state, [position for position, _ in streak])
            for state, streak in groupby(sorted(entries), lambda entry: entry[1])
        ]
        for (state, streak), (_, next_streak) in pairwise([*streaks, (None, [None])]):
            expected.append(
                (key, state, streak[0], streak[-1], next_streak[0], len(streak))
            )
    actual_df = find_streaks(
        create_df(spark, "k string, at long, s string", rows),
        "k",
        "at",
        ["s"],
        chunk_width,
    )
    assert_rows_equal(
        actual_df.select("k", "s", "first", "last", "next", "length"), expected
    )


@pytest.mark.parametrize("shortest", [1, 3, 40])
def test_missing_ranges(spark, shortest):
    rows = [(key, position) for key, position, _ in generate_state_sequences([None])]
    rows += [
        ("scattered", value)
        for value in (*range(-64, 129), 2**21, 2**42 - 1, 2**42, 2**50, 2**63 - 1)
    ]
    expected = [
        (key, low + 1, high - 1, high - low - 1)
        for key, values in group_by_key(rows).items()
        for (low,), (high,) in pairwise(sorted(values))
        if high - low > shortest
    ]
    input_df = create_df(spark, "k string, v long", rows * 2 + [("hot", None)])
    assert_rows_equal(
        find_missing_ranges(input_df, ["k"], "v", shortest, chunk_widths=[4]), expected
    )
    assert_rows_equal(find_missing_ranges(input_df, ["k"], "v", shortest), expected)


def test_quantiles_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "dense": [10**8 + rng.randrange(200_000) for _ in range(999)],
        "signed": [rng.randrange(-5, 6) for _ in range(100)] + [None],
        "extreme": [-(2**63), 2**63 - 1, 2**63 - 2, 2**63 - 3],
        None: [7],
        "unobserved": [None, None],
    }
    input_df = create_df(
        spark,
        "g string, v long",
        [(group, value) for group, values in groups.items() for value in values],
    )
    summaries = {
        row["g"]: row
        for row in summarize_distribution(input_df, "g", "v", QUARTILES).collect()
    }
    assert summaries.keys() == groups.keys()
    for group, values in groups.items():
        summary, non_null = summaries[group], sorted(
            value for value in values if value is not None
        )
        assert (summary["rows"], summary["observed"]) == (len(values), len(non_null))
        assert summary["mean"] == (
            pytest.approx(sum(non_null) / len(non_null)) if non_null else None
        )
        ranks = {"min": 1, "max": len(non_null)} | {
            name: math.ceil(quantile * len(non_null))
            for name, quantile in QUARTILES.items()
        }
        assert {name: summary[name] for name in ranks} == {
            n: non_null[k - 1] if non_null else None for n, k in ranks.items()
        }


def test_ranking_continues_across_partitions(spark):
    rng = random.Random(7)
    rows = [(f"s{index}", rng.choice([1, 1, 1, 2, 50])) for index in range(500)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(weight for _, weight in sorted_rows))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = with_global_rank(
            create_df(spark, "name string, w long", rows),
            [F.desc("w"), F.col("name")],
            "w",
        )
        assert_rows_equal(
            actual_df,
            [
                (*row, index + 1, running_totals[index], running_totals[-1])
                for index, row in enumerate(sorted_rows)
            ],
        )


def test_longest_prefix_matches_standard_library(spark):
    rng = random.Random(11)

    def generate_address(family):
        bits = family(0).max_prefixlen
        return family(
            sum(
                rng.getrandbits(1) << (bits - 1 - step * (bits - 1) // 7)
                for step in range(8)
            )
        )

    families = [ipaddress.IPv4Address, ipaddress.IPv6Address] * 100
    addresses = {generate_address(family) for family in families}
    networks = {
        f"{base}/{rng.randint(8, base.max_prefixlen)}"
        for base in map(generate_address, families[:80])
    }

    def find_longest_prefix(address) -> str | None:
        matching_cidrs = [
            cidr
            for cidr in networks
            if address in ipaddress.ip_network(cidr, strict=False)
        ]
        return min(
            matching_cidrs,
            key=lambda cidr: (-int(cidr.split("/")[1]), cidr),
            default=None,
        )

    expected = [
        (str(address), find_longest_prefix(address)) for address in addresses
    ] + [("junk", None), (None, None)]
    input_df = create_df(spark, "ip string", expected)
    registry_df = create_df(
        spark,
        "cidr string",
        [(cidr,) for cidr in [*networks, "0.0.0.0/33", "::/x", "/0", "0.0.0.0"]],
    )
    assert_rows_equal(
        with_longest_prefix(input_df, "ip", registry_df, "cidr"), expected
    )


def graph() -> list[tuple[str, str]]:
    """Build a graph with a long shuffled chain, a star, random edges, a self-loop and a bidirectional edge."""
    rng = random.Random(13)
    chain_nodes = [f"chain{index}" for index in rng.sample(range(400), 400)]
    star_edges = [("hub", f"ray{index}") for index in range(250)]
    random_edges = [
        (f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(110)
    ]
    return [
        *pairwise(chain_nodes),
        *star_edges,
        *random_edges,
        ("loop", "loop"),
        ("ray0", "hub"),
    ]


def search(
    edges: list[tuple[str, str]], sources: dict[str, str]
) -> dict[str, tuple[int, str]]:
    neighbours = group_by_key([*edges, *[(b, a) for a, b in edges]])
    visited = frontier = {node: (0, label) for node, label in sources.items()}
    while frontier:
        candidates_by_node = group_by_key(
            [
                (b, distance + 1, label)
                for a, (distance, label) in frontier.items()
                for (b,) in neighbours[a]
            ]
        )
        frontier = {
            node: min(candidates)
            for node, candidates in candidates_by_node.items()
            if node not in visited
        }
        visited = visited | frontier
    return visited


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components(spark, edges_per_task):
    edges = graph()
    actual_df = connected_components(
        create_df(spark, "a string, b string", edges), edges_per_task
    )
    nodes_by_component = group_by_key(collect_rows(actual_df["component", "node"]))
    components = [
        frozenset(node for (node,) in nodes) for nodes in nodes_by_component.values()
    ]
    assert Counter(components) == Counter(
        {frozenset(search(edges, {a: ""})) for a, _ in edges}
    )
    assert actual_df.count() == sum(map(len, components))


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_nearest_sources(spark, edges_per_task):
    edges = graph()
    sources = {
        "chain7": "x",
        "ray1": "b",
        "ray249": "a",
        "n1": "é",
        "n2": "z",
        "n3": "Z",
        "alone": "y",
    }
    sources_df = create_df(spark, "node string, label string", list(sources.items()))
    actual_df = find_nearest_sources(
        create_df(spark, "a string, b string", edges), sources_df, edges_per_task
    )
    assert_rows_equal(
        actual_df,
        [(node, *nearest) for node, nearest in search(edges, sources).items()],
    )


def test_small_graph_is_partitioned_across_all_cores(spark):
    with mock.patch.object(
        graph_operators, "_merge", wraps=graph_operators._merge
    ) as merge_spy:
        connected_components(
            create_df(spark, "a long, b long", list(pairwise(range(1000))))
        )
    assert merge_spy.call_args_list[0].args[1] >= spark.sparkContext.defaultParallelism
