"""Test warehouse contents after an initial load, a rerun, and a resumed load."""

import logging
import random
from unittest import mock

import pytest

from stakelens.loads import enrichment, jobs, peers
from stakelens.sources.tables import read_table
from stakelens.sources.warehouse import Warehouse
from tests.support import (
    AS_OF,
    assert_rows_equal,
    assert_tables_equal,
    make_blocks_body,
    create_data_dir,
    day,
    create_df,
    make_responses,
    make_query_result_body,
    collect_rows,
    get_sample_dir,
    settings,
    stopping_before,
)


def peer(
    node_id: str, export_day: int, last_updated: int | None, is_connectable: bool = True
) -> dict:
    return {
        "node_id": node_id,
        "exported_at": day(export_day),
        "last_updated": last_updated,
        "is_connectable": is_connectable,
    }


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.load_blocks, "block_proposals"),
        (jobs.load_validator_info, "validator_info"),
        (jobs.load_validator_performance, "validator_performance"),
        (jobs.backfill_validator_performance, "validator_performance"),
        (jobs.fill_client_cache, "client_lookups"),
    ],
)
def test_append_preserves_existing_rows_and_is_idempotent(spark, tmp_path, job, table):
    data_dir = get_sample_dir("sf0.01")
    existing_df = read_table(spark, data_dir, table)
    appended_df = job(spark, data_dir, output_dir=tmp_path).select(existing_df.columns)
    assert not appended_df.isEmpty()
    assert job(spark, data_dir, output_dir=tmp_path).isEmpty()
    assert_tables_equal(
        Warehouse.at(spark, tmp_path, data_dir).table(table).read(),
        existing_df.union(appended_df),
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.upsert_peers, peers.known_peers_table),
        (jobs.merge_late_blocks, lambda warehouse: warehouse.table("block_proposals")),
        (
            jobs.upsert_validator_info,
            lambda warehouse: warehouse.table("validator_info"),
        ),
        (jobs.retry_client_misses, lambda warehouse: warehouse.table("client_lookups")),
        (
            jobs.replace_depositor_info,
            lambda warehouse: warehouse.table("depositor_info"),
        ),
    ],
)
def test_merge_is_idempotent(spark, tmp_path, job, table):
    data_dir = get_sample_dir("sf0.001")
    snapshots = []
    for _ in range(2):
        job(spark, data_dir, output_dir=tmp_path)
        target_table = table(Warehouse.at(spark, tmp_path))
        snapshots.append(spark.read.parquet(*target_table.paths()))
        assert snapshots[-1].columns == target_table.schema.names
    assert not snapshots[0].isEmpty()
    assert_tables_equal(*snapshots)


def test_load_preserves_declared_extra_fields(spark, tmp_path):
    responses = make_responses(
        (
            "validator_performance",
            1,
            {"data": {"validatorindex": 2, "place": 7, "luck": 0.5, "ignored": 1}},
        ),
        (
            "depositor_labels",
            1,
            make_query_result_body({"label": "Pool", "site": "pool.example"}),
        ),
    )
    data_dir = create_data_dir(
        tmp_path / "data", feed_responses=responses, validator_performance=[(1,)]
    )
    output_kwargs = {"output_dir": tmp_path / "out"}
    extra_fields = "place int, luck double"
    jobs.load_validators(
        spark,
        data_dir,
        table_name="validator_performance",
        extra_fields=extra_fields,
        **output_kwargs,
    )
    jobs.load_routed_results(
        spark,
        data_dir,
        feed_names="depositor_labels",
        extra_fields="site string",
        **output_kwargs,
    )

    def read_output(table_name: str):
        return spark.read.parquet(
            *Warehouse.at(spark, tmp_path / "out").table(table_name).paths()
        )

    assert_rows_equal(
        read_output("validator_performance")["validatorindex", "place", "luck"],
        [(2, 7, 0.5)],
    )
    assert_rows_equal(
        read_output("depositor_labels")["label", "site"], [("Pool", "pool.example")]
    )


def test_each_pending_peer_run_logs_row_count(spark, warehouse, caplog):
    peer_records = [
        peer("a", 1, 100),
        peer("b", 1, 100),
        peer("a", 2, 100),
        peer("a", 3, 100),
    ]
    with caplog.at_level(logging.INFO, peers.__name__):
        peers.replace_changed_peers(
            warehouse, create_df(spark, "peers", peer_records), AS_OF
        )
    counts = [entry.args for entry in caplog.records if entry.name == peers.__name__]
    assert counts == [(day(1), 2), (day(2), 0), (day(3), 1)]


def test_interrupted_deposit_load_resumes_with_remaining_table(spark, tmp_path):
    deposits_body = make_query_result_body(
        *[{"block_number": number} for number in (11052984, 11052985, 12000001, None)]
    )
    responses = make_responses(
        ("deposits", 1, deposits_body), ("deposits_v2", 1, deposits_body)
    )
    data_dir = create_data_dir(
        tmp_path / "data", feed_responses=responses, deposits=[(12000000,)]
    )
    with stopping_before("deposits_v2"):
        jobs.load_deposits(spark, data_dir, output_dir=tmp_path / "out")
    resumed_df = jobs.load_deposits(spark, data_dir, output_dir=tmp_path / "out")
    assert_rows_equal(
        resumed_df["feed", "block_number"],
        [("deposits_v2", 11052985), ("deposits_v2", 12000001)],
    )
    stored_df = Warehouse.at(spark, tmp_path / "out", data_dir).table("deposits").read()
    assert_rows_equal(stored_df.select("block_number"), [(12000000,), (12000001,)])


def test_unchanged_peers_are_dropped_and_empty_run_resets_cursor(spark, warehouse):
    exports = [
        [("a", 100)],
        [("a", 100), ("b", 101)],
        [("a", 100), ("b", 101)],
        [("a", 100), ("b", 101)],
    ]
    peer_records, snapshots = [], []
    for export_day, documents in enumerate(exports):
        peer_records += [
            peer(node_id, export_day, last_updated)
            for node_id, last_updated in documents
        ] + [peer("c", export_day, 999, False)]
        write_result = peers.replace_changed_peers(
            warehouse, create_df(spark, "peers", peer_records), AS_OF
        )
        snapshots.append(
            sorted(
                node_id
                for node_id, *_ in collect_rows(
                    peers.get_changed_peers_table(warehouse).read()
                )
            )
        )
        assert write_result.count == len(snapshots[-1])
    assert snapshots == [["a"], ["b"], [], ["a", "b"]]
    assert (
        peers.replace_changed_peers(
            warehouse, create_df(spark, "peers", peer_records), AS_OF
        )
        is None
    )


@pytest.mark.parametrize("first_cursor", [0, 2, 9])
def test_export_cursors_match_sequential_replay(spark, first_cursor):
    rng = random.Random(first_cursor)
    latest_updates = [3] + [
        rng.choice([None, -1, 0, 1, 2, 3, 3, 3, 3, 4]) for _ in range(200)
    ]
    expected = [first_cursor]
    for last_updated in latest_updates[:-1]:
        expected.append(last_updated if (last_updated or 0) > expected[-1] else 0)
    peers_df = create_df(
        spark,
        "peers",
        [
            peer("a", export_day, last_updated)
            for export_day, last_updated in enumerate(latest_updates)
        ],
    )
    runs_df = peers.summarize_export_runs(peers_df, first_cursor).orderBy("exported_at")
    assert [run["cursor_before"] for run in runs_df.collect()] == expected


def test_upsert_is_independent_of_export_order(spark, warehouse):
    exports = {
        3: [{**peer("a", 3, 100), "ip": "late"}, {**peer("b", 3, 5), "ip": "second"}],
        1: [{**peer("a", 1, 200), "ip": "newest"}, {**peer("b", 1, 5), "ip": "first"}],
        2: [
            {**peer("a", 2, 300, False), "ip": "offline"},
            {**peer("c", 2, None), "ip": "undated"},
        ],
    }
    for export_day in (3, 1, 2, 1):
        merged_df = peers.merge_peers(
            warehouse, create_df(spark, "peers", exports[export_day]), AS_OF
        ).rows
    assert_rows_equal(
        merged_df["node_id", "ip"], [("a", "newest"), ("b", "second"), ("c", "undated")]
    )


BLOCK_RESPONSES = make_responses(
    ("blocks", 1, make_blocks_body((1, 5, "A"), (1, 5, "A"), (1, None, "A"))),
    ("blocks", 1, None),
    ("blocks", 2, make_blocks_body((1, 4, "late"), (1, 8, "A"))),
    ("blocks", 3, "{}"),
    ("blocks", 4, make_blocks_body((1, 8, "late"), (1, 9, "A"))),
)
EXPECTED_RUN_LOG = [
    (day(1), -1, 1, 2, 1, 5),
    (day(2), 5, 0, 1, 1, 8),
    (day(3), 8, 1, 0, 0, 8),
    (day(4), 8, 0, 1, 1, 9),
]


def make_node_page(client: str) -> str:
    return f"<table><tr><td>Client id</td><td>id</td></tr><tr><td>Client</td><td>{client}</td></tr></table>"


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_lookup_misses_are_cached_and_backfilled_from_later_pages(
    spark, warehouse, broadcast_bytes
):
    cache = warehouse.table("client_lookups")
    cache.append(
        create_df(
            spark,
            "client_lookups",
            [("known", "id", "heath", day(1)), (None, "", "", day(1))],
        )
    )
    current_peers_df = create_df(
        spark,
        "ip string",
        [(ip,) for ip in ("known", "hit", "hit", "miss", "unfetched", None)],
    )
    pages = [("hit", day(1), make_node_page("gorse")), ("miss", day(1), None)]
    pages = create_df(
        spark,
        "node_pages",
        pages
        + [(ip, day(20), make_node_page("ivy")) for ip in ("known", "hit", "miss")],
    )

    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}),
        mock.patch.object(
            enrichment, "node_clients", wraps=enrichment.node_clients
        ) as parse_spy,
    ):
        write_result = enrichment.cache_new_clients(
            warehouse, current_peers_df, pages, AS_OF
        )
    assert_rows_equal(
        parse_spy.call_args.args[0]["ip", "fetched_at"],
        [("hit", day(1)), ("miss", day(1))],
    )
    assert write_result.metrics == {"count": 2, "pending": 3, "found": 1}
    unchanged_rows = [("known", "heath"), (None, ""), ("hit", "gorse")]
    assert_rows_equal(
        cache.read()["ip", "client_name"], [*unchanged_rows, ("miss", "")]
    )
    assert_rows_equal(
        enrichment.backfill_lookup_misses(warehouse, pages),
        [("miss", "id", "ivy", day(20))],
    )
    assert_rows_equal(
        cache.read()["ip", "client_name"], [*unchanged_rows, ("miss", "ivy")]
    )
