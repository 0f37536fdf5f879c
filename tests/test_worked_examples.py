"""Tests for reports and data quality checks on small inputs with hand-computed results."""

from datetime import date, datetime, timedelta, timezone

import pytest

from stakelens.analytics import jobs as analytics
from stakelens.quality import jobs as quality
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    day,
    make_responses,
    make_query_result_body,
)

GENESIS_TIME = datetime(2020, 12, 1, 12, 0, 23, tzinfo=timezone.utc)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given input tables."""
    return lambda job, **tables: job(spark, create_data_dir(tmp_path, **tables))


def make_node(
    node_id: str,
    export_day: int = 1,
    ip: str | None = None,
    client: str | None = "A",
    version: str | None = None,
):
    user_agent = {"name": client, "version": version}
    return {
        "node_id": node_id,
        "exported_at": day(export_day),
        "is_connectable": True,
        "ip": ip,
        "user_agent": user_agent,
    }


def test_activation_wait_starts_at_first_deposit_and_uses_lower_median(run):
    deposit_offsets = [("a", 0), ("a", 300), ("b", 0), ("unset", 0)]
    deposits = [
        (1, GENESIS_TIME + timedelta(seconds=offset), "\\xd", f"\\x{pubkey}")
        for pubkey, offset in deposit_offsets
    ]
    epochs = [("0xa", 1), ("0xa", 5), ("0xb", 10), ("0xunset", 2**64 - 1)]
    validators = [
        {"pubkey": pubkey, "activationepoch": epoch} for pubkey, epoch in epochs
    ]
    result_df = run(
        analytics.activation_wait,
        deposits=[*deposits, (2, day(1), "\\xd", "\\xnew")],
        validator_info=validators,
    )
    assert_rows_equal(
        result_df,
        [(date(2020, 12, 1), 3, 2, 384, 3840), (date(2022, 11, 1), 1, 0, None, None)],
    )


def test_crowded_subnet_requires_five_nodes_with_valid_ips(run):
    at_threshold = [
        ("10.0.0.9", "A"),
        ("10.0.0.9", "a"),
        ("10.0.0.10", None),
        ("10.0.0.10", "A"),
        ("10.0.0.1", "A"),
    ]
    below_threshold = [("10.0.1.1", "A")] * 4 + [("10.0.1.01", "A")]
    peers = [
        make_node(str(i), ip=ip, client=client)
        for i, (ip, client) in enumerate(at_threshold + below_threshold)
    ]
    assert_rows_equal(
        run(analytics.crowded_subnets, peers=peers),
        [("10.0.0.0/24", 5, 3, 2, "10.0.0.10", 2)],
    )


def test_latest_version_is_compared_numerically_and_carried_forward(run):
    peers = [
        make_node("a", 1, version="v1.10.0"),
        make_node("b", 1, version="1.9.2"),
        make_node("c", 1, version="nightly"),
    ]
    result_df = run(
        analytics.client_version_adoption,
        peers=[*peers, peers[0], make_node("b", 2, version="1.9.2")],
    )
    assert_rows_equal(
        result_df,
        [(day(1), "A", 3, "1.10.0", 1, 1, 1 / 3), (day(2), "A", 1, "1.10.0", 0, 0, 0)],
    )


def test_validator_never_exits_before_it_activates(run):
    epochs = [(0, 2**63 - 1), (0, 225), (450, 0), (None, 0)]
    validators = [
        {"validatorindex": i, "activationepoch": start, "exitepoch": end}
        for i, (start, end) in enumerate(epochs)
    ]
    result_df = run(
        analytics.active_validators_daily, validator_info=validators
    ).filter("day < date'2020-12-05'")
    expected_counts = [(2, 0, 2, 64), (0, 1, 1, 32), (1, 1, 1, 32), (0, 0, 1, 32)]
    assert_rows_equal(
        result_df,
        [
            (date(2020, 12, day_of_month), *row)
            for day_of_month, row in enumerate(expected_counts, 1)
        ],
    )


def test_join_coverage_counts_unmatched_rows_and_fan_out(run):
    deposits = [
        (1, None, "\\xa", "\\xk"),
        (1, None, "\\xa", "\\xk"),
        (1, None, "\\xb", "\\xK"),
        (1, None, None, None),
    ]
    validators = [(1, "0xk"), (2, "0xk"), (None, None)]
    tables = {
        "validator_info": validators,
        "depositor_labels": [("0xa", "Pool")],
        "validator_performance": [(1,), (None,)],
    }
    expected = [
        ("deposit_validator", 4, 1, 1, 2, 4),
        ("deposit_label", 4, 1, 1, 0, 2),
        ("info_label", 0, 0, 0, 0, 0),
        ("validator_performance", 3, 1, 1, 0, 1),
        ("proposer_validator", 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(run(quality.join_coverage, deposits=deposits, **tables), expected)


def test_reconciliation_deduplicates_deposits(run):
    deposit_keys = [
        (1, "agrees"),
        (1, "agrees"),
        (1, "low"),
        (2, "low"),
        (1, "high"),
        (1, "silent"),
    ]
    deposits = [(block, None, f"\\x{depositor}") for block, depositor in deposit_keys]
    reported_totals = [
        ("0xagrees", 32),
        ("0xlow", 32),
        ("0xhigh", 32),
        ("0xhigh", 33),
        ("0xghost", 1),
        ("0xblank", None),
    ]
    expected = [
        ("0xlow", 64, 32, "reported_lower"),
        ("0xhigh", 32, 33, "reported_higher"),
        ("0xsilent", 32, None, "not_reported"),
        ("0xghost", None, 1, "no_deposits"),
    ]
    assert_rows_equal(
        run(
            quality.reconcile_depositor_totals,
            deposits=deposits,
            depositor_info=reported_totals,
        ),
        expected,
    )


def test_label_changes_compare_min_label_per_depositor(run):
    old_labels = [("same", "A"), ("same", "B"), ("moved", "A"), ("gone", "A")]
    new_labels = [("same", "A"), ("moved", "a"), ("gone", None), ("fresh", "C")]
    responses = make_responses(
        (
            "depositor_labels",
            1,
            make_query_result_body(
                *[
                    {"depositor": depositor, "label": label}
                    for depositor, label in new_labels
                ]
            ),
        )
    )
    result_df = run(
        quality.depositor_label_changes,
        depositor_labels=old_labels,
        feed_responses=responses,
    )
    expected = [
        ("moved", "A", "a", "relabelled"),
        ("gone", "A", None, "removed"),
        ("fresh", None, "C", "added"),
    ]
    assert_rows_equal(result_df, expected)
