"""Boundary tests for the thresholds and tie-breaking rules in the analytics reports."""

from datetime import date

import pytest

from stakelens.analytics import clients, entities, growth, nodes, ownership, returns
from tests.support import AS_OF, assert_rows_equal, day, create_df, collect_rows

SLOTS_PER_DAY = 7200


@pytest.mark.parametrize("guesses, supermajority", [("AAB", False), ("AAAAABB", True)])
def test_supermajority_is_strictly_above_two_thirds(spark, guesses, supermajority):
    blocks_df = create_df(
        spark,
        "block_proposals",
        [(1, slot, client) for slot, client in enumerate(guesses)],
    )
    assert_rows_equal(
        clients.compute_monthly_diversity(blocks_df)["top_client", "supermajority"],
        [("A", supermajority)],
    )


def test_block_leaves_the_rolling_window_after_thirty_days(spark):
    blocks_df = create_df(
        spark,
        "block_proposals",
        [(1, 0, "A"), (1, 29 * SLOTS_PER_DAY, "B"), (1, 30 * SLOTS_PER_DAY, "B")],
    )
    shares_df = clients.compute_rolling_share(blocks_df).filter("day >= '2020-12-30'")
    last_included_day = date(2020, 12, 30)
    first_excluded_day = date(2020, 12, 31)
    assert_rows_equal(
        shares_df,
        [
            (last_included_day, "A", 1, 0.5),
            (last_included_day, "B", 1, 0.5),
            (first_excluded_day, "B", 2, 1.0),
        ],
    )


def test_trend_counts_days_without_the_client_as_zero(spark):
    blocks_df = create_df(
        spark,
        "block_proposals",
        [(1, 712 * SLOTS_PER_DAY, "A"), (1, 713 * SLOTS_PER_DAY, "B")],
    )
    falling_trend, rising_trend = sorted(
        collect_rows(clients.share_trend(blocks_df, AS_OF))
    )
    assert falling_trend == pytest.approx(("A", 2, -1, -1, -31))
    assert rising_trend == pytest.approx(("B", 2, 1, 2, 32))
    assert_rows_equal(
        clients.share_trend(blocks_df.filter("predicted_client = 'A'"), AS_OF),
        [("A", 1, None, None, None)],
    )


def test_reward_at_threshold_is_not_an_outlier(spark):
    rewards = [69, 70, 100, 101, 102, 103, 104, 105, 110, 111, 112, 113]
    validators_df = create_df(
        spark, "client string, reward long", [("A", reward) for reward in rewards]
    )
    assert_rows_equal(returns.find_underperformers(validators_df), [("A", 69, 70)])


def test_blocking_set_requires_more_than_one_third_of_stake(spark):
    deposits_df = create_df(
        spark,
        "deposits",
        [(1, None, depositor, f"key of {depositor}") for depositor in "abc"],
    )
    ranking_df = entities.rank_stakers(
        deposits_df, create_df(spark, "depositor_labels", [])
    )
    assert_rows_equal(
        ranking_df["staker", "position", "in_blocking_set"],
        [("a", 1, True), ("b", 2, True), ("c", 3, False)],
    )


def test_provider_majority_requires_more_than_half_of_nodes(spark):
    asn_names = ["AMAZON-02", "Amazon Data", "Linode", "Vultr", None]
    peers_df = create_df(
        spark,
        "consensus_client string, asn_name string",
        [("a", name) for name in asn_names],
    )
    assert_rows_equal(
        nodes.compute_provider_concentration(peers_df), [("a", 4, 3, "Amazon", 0.5, 2)]
    )


def test_weekly_signups_extend_to_week_of_last_top_up(spark):
    deposits_df = create_df(
        spark, "deposits", [(1, day(6.9), "a", "key"), (2, day(14), "a", "key")]
    )
    expected = [
        (date(2022, 10, 31), 1, 1, 1, 1),
        (date(2022, 11, 7), 0, 0, 1, 1),
        (date(2022, 11, 14), 0, 0, 1, 1),
    ]
    assert_rows_equal(growth.count_weekly_signups(deposits_df), expected)


def test_export_without_connectable_nodes_counts_as_churn(spark):
    connectable_by_day = {1: True, 2: True, 3: False, 4: True}
    peer_rows = [
        {"node_id": "a", "exported_at": day(n), "is_connectable": is_connectable}
        for n, is_connectable in connectable_by_day.items()
    ]
    expected = [
        (day(1), 1, 1, 0, 0, 0),
        (day(2), 1, 0, 1, 0, 0),
        (day(3), 0, 0, 0, 0, 1),
        (day(4), 1, 0, 0, 1, 0),
    ]
    assert_rows_equal(
        nodes.compute_churn(create_df(spark, "peers", peer_rows)), expected
    )


def test_only_shared_non_empty_credentials_link_depositors(spark):
    # Synthetic addresses and credentials. One credential has the same value as a depositor address.
    deposit_rows = [("0xa", "0x1"), ("0xb", "0x1"), ("0xb", "0x2"), ("0xc", "0x2")]
    deposit_rows += [("0xc", "0x"), ("0xd", "0x"), ("0xd", "0xa")]
    deposits_df = create_df(
        spark, "depositor string, withdrawal_credential string", deposit_rows
    )
    labels_df = create_df(spark, "depositor_labels", [("0xa", "Zeta"), ("0xc", "Beta")])
    expected_clusters = [
        ("0xa", "0xa", 3),
        ("0xb", "0xa", 3),
        ("0xc", "0xa", 3),
        ("0xd", "0xd", 1),
    ]
    assert_rows_equal(ownership.find_owner_clusters(deposits_df), expected_clusters)
    expected_labels = [
        ("0xa", "Zeta", 0),
        ("0xb", "Beta", 1),
        ("0xc", "Beta", 0),
        ("0xd", None, None),
    ]
    assert_rows_equal(
        ownership.propagate_depositor_labels(deposits_df, labels_df), expected_labels
    )
