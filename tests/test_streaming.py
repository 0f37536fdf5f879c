"""A stream's table doesn't depend on arrival order, batch sizes, restarts or replays."""

import random
import shutil
from pathlib import Path
from unittest import mock

import pytest

from stakelens.expected_sql import load_expected_sql
from stakelens.sources import feeds as landed_feeds
from stakelens.sources.schemas import LONG, build_schema
from stakelens.sources.tables import stream_table
from stakelens.sources.warehouse import Warehouse
from stakelens.staging.blocks import SLOTS_PER_BUCKET
from stakelens.streaming import dashboard, feeds, jobs, peers
from stakelens.streaming.batches import KeyedTable, run_until_caught_up
from tests.dirty_tables import DirtyTableGenerator
from tests.support import (
    AS_OF,
    assert_rows_equal,
    assert_tables_equal,
    make_blocks_body,
    create_data_dir,
    day,
    append_input_file,
    make_responses,
    make_query_result_body,
    run_sql,
    stopping_before,
)

# Each stream with the table that it reads and the table that a batch writes last.
STREAMS = [
    (jobs.stream_blocks, "feed_responses", "live_blocks"),
    (jobs.stream_validator_pages, "feed_responses", "failed_validator_info_pages"),
    (jobs.stream_deposits, "feed_responses", "live_deposits"),
    (jobs.stream_deposit_matches, "feed_responses", "deposit_matches"),
    (jobs.stream_dashboard, "feed_responses", "live_ui_client_performance"),
    (jobs.stream_peer_refresh, "peers", "live_peers"),
    (jobs.stream_hourly_proposals, "block_proposals", "hourly_proposals"),
    (jobs.stream_latest_client, "block_proposals", "live_validator_clients"),
    (jobs.stream_entity_deposits, "deposits", "weekly_entity_deposits"),
]


def delete_checkpoint_commit(output_dir, batch: int) -> None:
    """Make it look as if the stream was killed after a batch's writes, before Spark noted them."""
    notes = list(output_dir.glob(f"_streams/*/commits/*{batch}*"))
    assert notes
    for note in notes:
        note.unlink()


@pytest.mark.parametrize("job, source, last_table", STREAMS)
def test_stream_survives_disorder_a_stop_and_a_replay(
    spark, tmp_path, job, source, last_table
):
    tables = DirtyTableGenerator(seed=2).tables()
    rows = random.Random(0).sample(tables[source], len(tables[source]))
    data_dir = create_data_dir(tmp_path / "data", **{**tables, source: rows[::3]})

    def run():
        return job(spark, data_dir, output_dir=tmp_path / "out", files_per_batch=1)

    run()
    delete_checkpoint_commit(tmp_path / "out", batch=0)
    append_input_file(tmp_path / "data", source, rows[1::3])
    append_input_file(tmp_path / "data", source, rows[2::3])
    with stopping_before(last_table):
        run()
    expected = run_sql(load_expected_sql(job.__name__), data_dir)
    assert expected.num_rows
    assert_tables_equal(run(), expected)


def test_running_stream_picks_up_files_as_they_land(spark, tmp_path, warehouse):
    append_input_file(
        tmp_path,
        "feed_responses",
        make_responses(("blocks", 1, make_blocks_body((1, 9, "A")))),
    )
    stream = feeds.block_stream(
        stream_table(spark, tmp_path, "feed_responses"), warehouse
    ).start()
    try:
        stream.processAllAvailable()
        append_input_file(
            tmp_path,
            "feed_responses",
            make_responses(("blocks", 2, make_blocks_body((1, 9, "A"), (1, 2, "B")))),
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows_equal(
        feeds.get_blocks_table(warehouse).read().select("slot"), [(9,), (2,)]
    )


def test_failed_pages_are_recorded(spark, tmp_path, warehouse):
    landed = make_responses(
        ("validator_info", 1, {"data": []}),
        ("validator_info", 2, {"data": None}),
        ("blocks", 1, None),
    )
    jobs.stream_validator_pages(
        spark,
        create_data_dir(tmp_path / "data", feed_responses=landed),
        output_dir=warehouse.root,
    )
    assert_rows_equal(
        feeds.get_failed_pages_table(warehouse, landed_feeds.VALIDATOR_INFO).read(),
        [(1, day(2))],
    )


def test_match_window_includes_both_ends(spark, tmp_path):
    days = {1: 4.999, 2: 5, 3: 8, 4: 8.001}
    records = [
        (
            "validator_info",
            days[index],
            {"data": {"validatorindex": index, "pubkey": "0xab"}},
        )
        for index in days
    ]
    *early, deposit = make_responses(
        *records,
        (
            "deposits",
            5,
            make_query_result_body({"validator": "\\xab", "block_number": 7}),
        ),
    )
    data_dir = create_data_dir(tmp_path, feed_responses=early)
    append_input_file(tmp_path, "feed_responses", [deposit])
    matches = jobs.stream_deposit_matches(spark, data_dir, files_per_batch=1)
    assert_rows_equal(matches, [("0xab", 2, 7, 4, 1), ("0xab", 3, 7, 4, 2)])


def test_keyed_table_folds_its_parts_and_survives_their_expiry(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("stakelens.sources.warehouse.PARTS_PER_MERGE", 2)
    table = KeyedTable(
        "counts", ["proposer_index"], build_schema(proposer_index=LONG, count=LONG)
    )
    for batch in range(4):
        append_input_file(tmp_path, "block_proposals", [(0, batch), (batch, batch)])
        counts = (
            stream_table(spark, tmp_path, "block_proposals")
            .groupBy("proposer_index")
            .count()
        )
        run_until_caught_up(table.writer(counts, warehouse))
        for path in warehouse.table("counts").superseded_paths():
            shutil.rmtree(path.removeprefix("file:"))
    assert_rows_equal(table.read(warehouse), [(0, 5), (1, 1), (2, 1), (3, 1)])
    assert len(warehouse.table("counts").paths()) == 1
    assert warehouse.table("counts").read().count() == 4


def test_absurd_slot_does_not_stop_the_streams(spark, tmp_path):
    stray = [(1, 10**13, "A"), (1, 2**63 - 1, "A")]
    landed = make_responses(("blocks", 1, make_blocks_body(*stray)))
    data_dir = create_data_dir(tmp_path, feed_responses=landed, block_proposals=stray)
    assert_rows_equal(
        jobs.stream_blocks(spark, data_dir), [(*block, None) for block in stray]
    )
    assert_rows_equal(
        jobs.stream_hourly_proposals(spark, data_dir), [(None, "A", 2, 2**63 - 1)]
    )


def test_late_block_reads_only_its_own_slot_range(spark, tmp_path, warehouse):
    def deliver(*ranges: int) -> None:
        body = make_blocks_body(
            *[(len(ranges), at * SLOTS_PER_BUCKET, "A") for at in ranges]
        )
        append_input_file(
            tmp_path, "feed_responses", make_responses(("blocks", 1, body))
        )
        jobs.stream_blocks(spark, tmp_path, output_dir=warehouse.root)

    deliver(0, 1, 2, 3)
    with mock.patch.object(feeds, "unseen", wraps=feeds.unseen) as compare:
        deliver(0, 4)
    assert [
        Path(path).parent.name for path in compare.call_args.args[1].inputFiles()
    ] == ["bucket=0"]


def test_export_of_one_node_enriches_one_node(spark, tmp_path, warehouse):
    def export(number: int, *nodes: str) -> list[dict]:
        current = {
            "exported_at": day(number),
            "is_connectable": True,
            "ip": f"10.0.0.{number}",
        }
        return [{**current, "node_id": node} for node in nodes]

    data_dir = create_data_dir(
        tmp_path / "data",
        peers=export(1, "a", "b"),
        asn_ranges=[("10.0.0.2/32", 7, "Net")],
    )
    jobs.stream_peer_refresh(spark, data_dir, output_dir=warehouse.root)
    append_input_file(tmp_path / "data", "peers", export(2, "b"))
    found = jobs.stream_peer_refresh(spark, data_dir, output_dir=warehouse.root)
    assert_rows_equal(found["node_id", "asn"], [("a", None), ("b", 7)])
    for table in (peers.DOCUMENTS, peers.NETWORKS, peers.ENRICHED):
        assert_rows_equal(
            spark.read.parquet(warehouse.table(table.name).paths()[-1]).select(
                "node_id"
            ),
            [("b",)],
        )


def test_dashboard_shows_the_history_while_no_response_has_landed(
    spark, tmp_path, warehouse
):
    tables = DirtyTableGenerator(seed=3).tables()
    landed = tables.pop("feed_responses")
    data_dir = tmp_path / "data"
    for name, rows in tables.items():
        append_input_file(data_dir, name, rows)
    (data_dir / "feed_responses.parquet").mkdir()
    from_history = run_sql(
        load_expected_sql("stream_dashboard"),
        create_data_dir(tmp_path / "history", **tables),
    )
    assert_tables_equal(
        jobs.stream_dashboard(spark, data_dir, output_dir=warehouse.root), from_history
    )

    append_input_file(data_dir, "feed_responses", landed)
    shown = jobs.stream_dashboard(spark, data_dir, output_dir=warehouse.root)
    assert_tables_equal(shown, run_sql(load_expected_sql("stream_dashboard"), data_dir))


@pytest.mark.parametrize(
    "stop, defer_joins",
    [
        ("dashboard_deposits", True),
        ("live_ui_depositor_performance", False),
        ("live_ui_client_performance", False),
    ],
)
def test_dashboard_resumes_after_a_stop_in_its_first_batch(
    spark, tmp_path, stop, defer_joins
):
    data_dir = create_data_dir(
        tmp_path / "data", **DirtyTableGenerator(seed=3).tables()
    )
    warehouse = Warehouse.at(spark, tmp_path / "out", seed_dir=data_dir)
    with stopping_before(stop):
        jobs.stream_dashboard(spark, data_dir, output_dir=warehouse.root)
    landing = stream_table(spark, data_dir, "feed_responses")
    run_until_caught_up(
        dashboard.dashboard_stream(landing, warehouse, AS_OF, defer_joins)
    )
    assert_tables_equal(
        dashboard.build_overview(warehouse),
        run_sql(load_expected_sql("stream_dashboard"), data_dir),
    )
