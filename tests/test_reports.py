"""Tests for reports materialized from loaded tables, and for proposal luck with hand-computed results."""

import threading
from unittest import mock

import pytest

from stakelens.analytics.luck import compute_proposal_luck
from stakelens.expected_sql import load_expected_sql
from stakelens.plans.jobs import refresh_reports
from stakelens.plans.reports import (
    REPORTS,
    MAX_CONCURRENT_REPORTS,
    get_report_table,
    write_reports,
)
from stakelens.sources.folders import snapshot
from stakelens.sources.schemas import INPUT_TABLES
from stakelens.sources.tables import read_table
from tests.dirty_tables import DirtyTableGenerator
from tests.support import (
    AS_OF,
    assert_rows_equal,
    assert_tables_equal,
    make_blocks_body,
    create_data_dir,
    day,
    files_behind_writes,
    create_df,
    append_input_file,
    make_responses,
    make_query_result_body,
    run_sql,
    stopping_before,
    count_writes_reading_from,
)


def test_refresh_resumes_after_interruption_and_skip_loads_leaves_feed_tables_unchanged(
    spark, tmp_path, warehouse
):
    signups = make_query_result_body(
        {"first_deposit_week": day(7).isoformat(), "validator_count": 3}
    )
    responses = make_responses(
        ("blocks", 1, make_blocks_body((1, 1000, "A"))), ("weekly_signups", 1, signups)
    )
    data_dir = create_data_dir(
        tmp_path / "data",
        block_proposals=[(1, 0, "A", day(1))],
        feed_responses=responses,
    )

    def refresh(names: str, **options):
        return refresh_reports(
            spark, data_dir, output_dir=warehouse.root, report_names=names, **options
        )

    with stopping_before("report_slot_gaps"):
        refresh("slot_gaps, weekly_signups")
    slot_gaps_summary = ("slot_gaps", 1, 1 + 999 + 999)
    assert_rows_equal(
        refresh("slot_gaps, weekly_signups"),
        [slot_gaps_summary, ("weekly_signups", 0, 0)],
    )
    assert_rows_equal(warehouse.table("weekly_signups").read(), [(day(7), 3)])

    append_input_file(
        tmp_path / "data",
        "feed_responses",
        [(9, "blocks", day(2), '[{"proposer_index": 1, "slot": 5000}]')],
    )
    assert_rows_equal(refresh("slot_gaps", skip_loads=True), [slot_gaps_summary])
    assert read_table(spark, warehouse.root, "block_proposals").count() == 2
    assert get_report_table(warehouse, "slot_gaps").read().count() == 1


@pytest.mark.parametrize("skip_loads", [False, True])
def test_missing_input_raises_and_writes_no_report(
    spark, tmp_path, warehouse, skip_loads
):
    for name in INPUT_TABLES.keys() - {"deposits"}:
        append_input_file(tmp_path / "data", name, [])
    options = {
        "output_dir": warehouse.root,
        "report_names": "top_depositors",
        "skip_loads": skip_loads,
    }
    with pytest.raises(FileNotFoundError, match="deposits"):
        refresh_reports(spark, tmp_path / "data", **options)
    assert not get_report_table(warehouse, "top_depositors").exists()


@pytest.mark.parametrize(
    "table, names",
    [
        ("block_proposals", "client_diversity_by_month,rolling_client_share"),
        ("block_proposals", "client_switches,validator_client_history"),
        (
            "block_proposals",
            "apr_by_client,underperforming_validators,entity_client_diversity",
        ),
        ("deposits", "validator_health_by_entity,validator_owners,apr_by_entity"),
        ("deposits", "depositor_clusters,spread_depositor_labels"),
    ],
)
def test_related_reports_scan_table_once_and_match_expected_sql_on_dirty_input(
    spark, tmp_path, warehouse, table, names
):
    data_dir = create_data_dir(
        tmp_path / "data", **DirtyTableGenerator(seed=3).tables()
    )
    with files_behind_writes() as reads:
        refresh_reports(
            spark,
            data_dir,
            output_dir=warehouse.root,
            report_names=names,
            skip_loads=True,
        )
    for name in names.split(","):
        assert_tables_equal(
            get_report_table(warehouse, name).read(),
            run_sql(load_expected_sql(name), data_dir),
        )
    assert count_writes_reading_from(reads, f"{table}.parquet") == 1


def test_reports_handle_slot_outside_date_range(spark, tmp_path, warehouse):
    data_dir = create_data_dir(
        tmp_path / "data",
        block_proposals=[(1, 0, "A"), (1, 2**62, "B"), (1, 2**62, "B")],
    )
    expected_counts = {
        "client_diversity_by_month": 2,
        "rolling_client_share": 0,
        "client_switches": 1,
    }
    names = ",".join([*expected_counts, "validator_client_history"])
    refresh_reports(
        spark, data_dir, output_dir=warehouse.root, report_names=names, skip_loads=True
    )
    for name, count in expected_counts.items():
        assert get_report_table(warehouse, name).read().count() == count
        assert_tables_equal(
            get_report_table(warehouse, name).read(), REPORTS[name](spark, data_dir)
        )


def test_loads_before_reports_do_not_call_count(spark, tmp_path, warehouse):
    # The labels are synthetic test data.
    responses = make_responses(
        (
            "depositor_labels",
            1,
            make_query_result_body({"label": "Pool"}, {"label": "Pool"}),
        )
    )
    data_dir = create_data_dir(tmp_path / "data", feed_responses=responses)
    with mock.patch.object(type(spark.range(0)), "count", return_value=0) as mock_count:
        refresh_reports(
            spark, data_dir, output_dir=warehouse.root, report_names="slot_gaps"
        )
    mock_count.assert_not_called()
    assert_rows_equal(
        warehouse.table("depositor_labels").read(), [(None, "Pool", None)] * 2
    )


def test_writes_all_reports_with_bounded_thread_pool(spark, warehouse):
    threads = set()

    def fake_report(session, data_dir):
        threads.add(threading.current_thread())
        return session.range(3, numPartitions=1)

    reports = {f"numbers_{i}": fake_report for i in range(3 * MAX_CONCURRENT_REPORTS)}
    with mock.patch.dict(REPORTS, reports):
        write_results = write_reports(warehouse, list(reports), AS_OF)
    assert {
        name: result.count for name, result in write_results.items()
    } == dict.fromkeys(reports, 3)
    assert len(threads) <= MAX_CONCURRENT_REPORTS


def test_rejects_unknown_report(spark, tmp_path):
    with pytest.raises(ValueError, match="horoscope"):
        refresh_reports(
            spark, create_data_dir(tmp_path), report_names="slot_gaps,horoscope"
        )


def test_luck_splits_expected_proposals_among_active_validators(spark):
    far_future_epoch = 1_000_001
    spans = [
        (1, "Early", 0, 2),
        (2, "Late", 1, far_future_epoch),
        (3, "Idle", 2, 3),
        (4, "Between blocks", 5, 6),
    ]
    blocks = [(1, 0), (1, 0), (1, 32), (2, 64), (2, 2**62)]
    invalid_blocks = [(1, 64), (2, 31), (9, 0), (1, -1), (None, 0), (1, None)]
    luck_df = compute_proposal_luck(
        create_df(
            spark,
            "validatorindex long, staking_entity string, start long, stop long",
            spans,
        ),
        create_df(spark, "block_proposals", blocks + invalid_blocks),
    )
    assert_rows_equal(
        luck_df,
        [("Early", 2, 1.5, 2 / 1.5), ("Late", 2, 2.0, 1.0), ("Idle", 0, 0.5, 0.0)],
    )


def test_luck_materializes_epoch_and_entity_totals_without_cross_product(spark):
    entities = ["", "B", "C", "D"]
    spans = [(index, entity, 0, 20) for index, entity in enumerate(entities)]
    blocks = [
        (index, 32 * epoch + index) for index in range(4) for epoch in range(10)
    ] * 2
    row_counts = []

    def snapshot_and_record_count(df):
        result = snapshot(df)
        row_counts.append(result.count)
        return result

    with mock.patch("stakelens.analytics.luck.snapshot", snapshot_and_record_count):
        luck_df = compute_proposal_luck(
            create_df(
                spark,
                "validatorindex long, staking_entity string, start long, stop long",
                spans,
            ),
            create_df(spark, "block_proposals", blocks),
        )
    assert_rows_equal(luck_df, [(entity, 10, 10.0, 1.0) for entity in entities])
    assert row_counts == [len(spans), 10 + len(entities), 2]
