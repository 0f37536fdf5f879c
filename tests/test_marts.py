"""Test dashboard mart aggregations on cases small enough to check by hand."""

import pytest

from stakelens.marts import nodes, staking
from tests.support import AS_OF, assert_rows_equal, day, create_df


def test_client_info_distinguishes_lookup_miss_from_no_lookup(spark):
    peers_df = create_df(
        spark,
        "ip string, consensus_client string",
        [("hit", "a"), ("miss", "a"), ("new", "a"), (None, "a")],
    )
    lookups = [
        ("hit", "", "gorse", day(1)),
        ("hit", "", "heath", day(2)),
        ("miss", "", "", day(1)),
    ]
    lookups = create_df(spark, "client_lookups", [*lookups, (None, "", "x", day(1))])
    expected_deduplicated = [
        ("a", "heath", 1, AS_OF),
        ("a", "", 1, AS_OF),
        ("a", None, 2, AS_OF),
    ]
    assert_rows_equal(
        nodes.client_info(peers_df, lookups, AS_OF),
        [*expected_deduplicated, ("a", "gorse", 1, AS_OF)],
    )
    assert_rows_equal(
        nodes.client_info(peers_df, lookups, AS_OF, count_once=True),
        expected_deduplicated,
    )


@pytest.mark.parametrize("count_once, totals", [(False, (6, 3)), (True, (2, 1))])
def test_peers_sharing_an_ip_fan_out_unless_counted_once(spark, count_once, totals):
    peers = [("shared", client, "AMAZON-02") for client in "aab"] + [(None, "a", None)]
    peers = create_df(
        spark, "ip string, consensus_client string, asn_name string", peers
    )
    expected = [(client, "Amazon", total, AS_OF) for client, total in zip("ab", totals)]
    assert_rows_equal(nodes.consensus_hosting_info(peers, AS_OF, count_once), expected)


def test_unlabelled_amounts_are_grouped_separately_from_explicit_others_label(spark):
    amounts_df = create_df(
        spark, "depositor_info", [("a", 32, None), ("b", 64, 1), (None, 32, 1)]
    )
    labels_df = create_df(
        spark, "depositor_labels", [("a", "Others", "whale"), ("a", "Others", "pool")]
    )
    assert_rows_equal(
        staking.depositor_staking(amounts_df, labels_df),
        [("Others", "pool", 64, None), ("Others", None, 96, 2)],
    )


@pytest.mark.parametrize("count_once, rows", [(False, 4), (True, 1)])
def test_top_ups_and_duplicate_records_fan_out_unless_counted_once(
    spark, count_once, rows
):
    deposits_df = create_df(
        spark, "depositor string, validator string", [("a", "key"), ("a", "key")]
    )
    labels_df = create_df(spark, "depositor_labels", [("a", "Pool")])
    validators_df = create_df(spark, "validator_info", [(1, "key"), (1, "key")])
    clients_df = create_df(spark, "validator_index long, client string", [(1, "A")])
    performance_df = create_df(spark, "validator_performance", [(1, 0, 0, 120000000)])
    distribution_df = staking.staking_client_distribution(
        deposits_df, labels_df, validators_df, clients_df, AS_OF, count_once
    )
    assert_rows_equal(distribution_df, [("Pool", "A", rows, AS_OF)])
    returns_df = staking.depositor_performance(
        deposits_df, labels_df, validators_df, performance_df, AS_OF, count_once
    )
    assert_rows_equal(returns_df, [("Pool", 0.045, AS_OF)] * rows)


def test_growth_compares_last_month_with_prior_total(spark):
    totals = [("total_validators", None, 10), ("total_depositors", None, 4)]
    weekly = [
        ("weekly_depositors", day(-16), 1),
        ("weekly_depositors", day(-23), 32),
        ("weekly_validators", day(1), 5),
    ]
    overview_df = staking.staking_overview(
        create_df(spark, "staking_figures", totals + weekly), AS_OF
    )
    assert_rows_equal(overview_df, [(10, 4, 320, 0.0313, None, AS_OF)])
    assert staking.staking_overview(
        create_df(spark, "staking_figures", totals[:1] + weekly), AS_OF
    ).isEmpty()
