"""Tests for feed parsing, peer exports, the warehouse and the database."""

import json
import uuid
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F

from stakelens.loads.jobs import load_validator_info
from stakelens.quality.responses import QUARANTINE_TABLE, quarantine_responses
from stakelens.session import new_scratch_path
from stakelens.sources import feeds, peer_exports
from stakelens.sources.folders import exists, table_path
from stakelens.sources.jobs import import_peer_exports
from stakelens.sources.tables import read_table
from stakelens.sources.warehouse import Warehouse
from stakelens.streaming.jobs import stream_deposits
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_data_dir,
    day,
    create_df,
    make_responses,
    make_query_result_body,
    collect_rows,
    get_sample_dir,
)


def parse_feed_bodies(spark, feed, bodies: list, *columns: str) -> list[tuple]:
    responses_df = create_df(
        spark,
        "feed_responses",
        make_responses(*[(feed.name, 1, body) for body in bodies]),
    )
    return collect_rows(
        feeds.extract_feed_rows(responses_df, feed)
        .orderBy(*feeds.DELIVERY_ORDER)
        .select(*columns)
    )


# Synthetic response bodies that are deliberately malformed.
MALFORMED_BODIES = [
    '[{"slot": 1}',
    '[{"slot": 1}, {"slot"',
    '[{"slot": 1}] trailing',
    '[{"slot": 1}][{"slot": 2}]',
    '[{"slot": 1}], [2]',
    '[{"slot": 1}]]',
    '[{"slot": 1}]}',
    '[{"slot": 1}], "more": 2',
    '[{"slot": 1},]',
    '[{"slot": 1 "proposer_index": 2}]',
    '[{"slot": 1, "extra": {"a": tru}}]',
    "[{'slot': 1}]",
    '[{"slot": 01}]',
    '[{"slot": 1, "score": NaN}]',
    "<html></html>",
    " ",
]


def test_extracts_rows_only_from_well_formed_json(spark):
    bodies_without_rows = [
        None,
        "",
        '{"error": "denied"}',
        '{"slot": 1}',
        "null",
        '"[]"',
        "[]",
    ]
    assert parse_feed_bodies(
        spark,
        feeds.BLOCKS,
        [*MALFORMED_BODIES, *bodies_without_rows, '\n [{"slot": 9}] \n'],
        "slot",
    ) == [(9,)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_rows = [
        {"slot": value, "best_guess_single": "ok"}
        for value in ("7", 7.5, True, [7], {}, 2**63)
    ]
    mistyped_rows += [
        {"slot": 1, "best_guess_single": value}
        for value in (7, -0.5, False, ["x"], {"a": 1})
    ]
    for bodies in ([mistyped_rows], [[row] for row in mistyped_rows]):
        assert (
            parse_feed_bodies(spark, feeds.BLOCKS, bodies, "slot", "best_guess_single")
            == [(None, "ok")] * 6 + [(1, None)] * 5
        )


def test_preserves_strings_that_resemble_other_json_types(spark):
    values = ["7", "true", "null", "[1]", '{"a":1}', ""]
    bodies = [[{"best_guess_single": value}] for value in values]
    assert parse_feed_bodies(spark, feeds.BLOCKS, bodies, "best_guess_single") == [
        (value,) for value in values
    ]


def test_only_objects_become_rows_and_keys_are_case_sensitive(spark):
    body = '[1, null, "x", [{"slot": 2}], {}, {"SLOT": 3}, {"slot": 4, "slot": 5}]'
    assert parse_feed_bodies(spark, feeds.BLOCKS, [body], "position", "slot") == [
        (4, None),
        (5, None),
        (6, 5),
    ]


def test_parses_validator_pages_with_array_or_single_object(spark):
    record = {"validatorindex": 1, "exitepoch": 2**64 - 1, "name": "名前 🙂"}
    pages = [{"data": [record]}, json.dumps({"data": record}, ensure_ascii=False)]
    pages += [{"data": None}, {}, [{"data": record}]]
    pages += [
        {"data": [{"validatorindex": 2, "exitepoch": epoch}]} for epoch in ("5", 5.5)
    ]
    actual = parse_feed_bodies(spark, feeds.VALIDATOR_INFO, pages, *record)
    assert actual == [tuple(record.values())] * 2 + [(2, None, None)] * 2


def test_amounts_keep_precision_and_incomplete_results_are_skipped(spark):
    completed_body = json.dumps(
        make_query_result_body(
            {"eth_deposited": 0}, {"eth_deposited": 1e-9}, {"eth_deposited": "3"}
        )
    )
    bodies = [
        completed_body.replace(": 0}", ": 1234567890123456.123456789}"),
        make_query_result_body({}, state="QUERY_STATE_EXECUTING"),
    ]
    amounts = [(Decimal("1234567890123456.123456789"),), (Decimal("1e-9"),), (None,)]
    assert (
        parse_feed_bodies(spark, feeds.DEPOSITOR_INFO, bodies, "eth_deposited")
        == amounts
    )


def test_amounts_in_scientific_notation_keep_precision(spark):
    amounts = {
        "1.23456789123456789e8": Decimal("123456789.123456789"),
        "-123456789123456789123E-9 ": Decimal("-123456789123.456789123"),
        "1e+40": None,
        "1e-999": 0,
        '"1e2"': None,
    }
    body = json.dumps(
        make_query_result_body(
            {"depositor": '"eth_deposited": 1e2,', "eth_deposited": 0}
        )
    )
    bodies = [
        body.replace(": 0}", f": {number}}}") for number in (*amounts, "01e2", "1e2e3")
    ]
    actual = parse_feed_bodies(
        spark, feeds.DEPOSITOR_INFO, bodies, "depositor", "eth_deposited"
    )
    assert actual == [('"eth_deposited": 1e2,', amount) for amount in amounts.values()]


def test_runs_before_latest_complete_run_are_not_parsed(spark):
    bodies = {
        1: make_query_result_body({"label": "old"}),
        2: make_query_result_body({"label": "new"}),
        3: None,
    }
    responses_df = create_df(
        spark,
        "feed_responses",
        make_responses(*[("depositor_labels", *run) for run in bodies.items()]),
    )
    with mock.patch.object(
        feeds, "with_document", wraps=feeds.with_document
    ) as parse_spy:
        assert_rows_equal(
            feeds.get_latest_complete_result(
                responses_df, feeds.DEPOSITOR_LABELS
            ).select("label"),
            [("new",)],
        )
    assert [
        collect_rows(call.args[0].select("run_at")) for call in parse_spy.call_args_list
    ] == [[(day(3),)], [(day(2),)]]


def test_invalid_responses_are_quarantined_with_full_body(spark, warehouse):
    cases = [
        ("blocks", "[{}, 1, {}]", "ok", 2),
        ("validator_info", '{"data": {}}', "ok", 1),
        ("deposits", json.dumps(make_query_result_body()), "ok", 0),
        ("Blocks", None, "unknown_feed", None),
        ("blocks", "", "no_body", None),
        ("blocks", "null", "rejected", None),
        ("deposits", "[]", "rejected", None),
        *[("blocks", body, "malformed", None) for body in MALFORMED_BODIES],
    ]
    responses_df = create_df(
        spark,
        "feed_responses",
        make_responses(*[(feed, 1, body) for feed, body, *_ in cases]),
    )
    verdicts_df = quarantine_responses(warehouse, responses_df).rows.orderBy(
        "response_id"
    )
    assert collect_rows(verdicts_df["verdict", "row_count"]) == [
        case[2:] for case in cases
    ]
    quarantined_df = warehouse.table(QUARANTINE_TABLE).read()["feed", "body", "verdict"]
    assert_rows_equal(quarantined_df, [case[:3] for case in cases if case[2] != "ok"])


def test_exports_round_trip_through_json_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    edge_case = {
        "user_agent_raw": 'a "b"\r\n\u2028名',
        "is_connectable": True,
        "exported_at": day(1.0000001),
    }
    peers_df = read_table(spark, get_sample_dir("sf0.001"), "peers").union(
        create_df(spark, "peers", [edge_case])
    )
    peers_df.select(peer_exports.serialize_document()).write.text(
        str(tmp_path / "exports")
    )
    # Synthetic lines that are deliberately malformed.
    valid_line = '{"node_id":"damaged","is_connectable":true}'
    malformed_lines = [
        valid_line[:-1],
        valid_line + valid_line,
        f"[{valid_line}]",
        "junk",
    ]
    (tmp_path / "exports" / "damaged.txt").write_text(
        "\n".join(malformed_lines) + "\n\n"
    )

    imported_df = import_peer_exports(
        spark, str(tmp_path / "exports"), output_dir=tmp_path / "out"
    )
    assert_tables_equal(imported_df, peers_df.filter("is_connectable"))
    quarantined_df = (
        Warehouse.at(spark, tmp_path / "out")
        .table(peer_exports.QUARANTINE_TABLE)
        .read()
    )
    assert_rows_equal(quarantined_df, [(line,) for line in malformed_lines])


def test_read_returns_last_replace_plus_later_appends(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    original_df = table.read()
    write_result = table.replace(
        original_df.select((F.col("id") + 10).alias("id")), total=F.sum("id")
    )
    table.append(spark.range(1))
    assert write_result.metrics == {"count": 2, "total": 21}
    assert_rows_equal(table.read(), [(10,), (11,), (0,)])
    assert_rows_equal(original_df, [(0,), (1,)])
    assert table.superseded_paths() == [
        f"{warehouse.root}/numbers/{table.writes()[0].folder}"
    ]


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, mode):
    table = warehouse.table("numbers")
    table.append(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        getattr(table, mode)(
            spark.range(100).filter(F.assert_true(F.col("id") < 99, "lost").isNull())
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.append(spark.range(1))
    assert table.read().count() == 3


def test_appends_are_compacted_without_directory_listing(spark, warehouse, monkeypatch):
    monkeypatch.setattr("stakelens.sources.warehouse.PARTS_PER_MERGE", 3)
    monkeypatch.setattr(
        "stakelens.sources.warehouse.matching_paths",
        mock.Mock(side_effect=AssertionError),
    )
    for batch in range(18):
        table = warehouse.for_run(f"batch_{batch}").table("numbers")
        assert [
            table.append(spark.range(batch, batch + 1, 1, 1)).count for _ in range(2)
        ] == [1, 1]
    with mock.patch("stakelens.sources.manifests.exists", wraps=exists) as exists_spy:
        assert len(table.paths()) == 2
    assert exists_spy.call_count <= 10
    assert_rows_equal(table.read(), [(batch,) for batch in range(18)])
    assert_rows_equal(table.read_before_run(), [(batch,) for batch in range(17)])


def test_buckets_can_be_read_and_replaced_individually_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("stakelens.sources.warehouse.PARTS_PER_MERGE", 2)
    table = warehouse.table("numbers", spark.range(0).schema).bucketed_by(
        F.col("id") % 3
    )
    for start, stop in ((0, 2), (2, 2), (2, 6)):
        assert_rows_equal(
            table.append(spark.range(start, stop)).rows,
            [(i,) for i in range(start, stop)],
        )
    assert_rows_equal(table.read_buckets(lambda bucket: bucket == 1), [(1,), (4,)])
    original_paths = table.paths()
    table.replace_buckets(spark.range(7, 8), {1})
    assert_rows_equal(table.read(), [(0,), (2,), (3,), (5,), (7,)])
    assert table.paths()[:2] == original_paths[::2]


def test_ignores_directory_not_listed_in_manifest(spark, warehouse):
    spark.range(5).write.parquet(f"{warehouse.root}/numbers/00000001.append.stopped")
    table = warehouse.for_run("nightly").table("numbers")
    table.append(spark.range(1))
    assert_rows_equal(table.read(), [(0,)])


def test_append_is_idempotent_per_run_and_returns_same_metrics(spark, warehouse):
    warehouse.table("numbers").append(spark.range(1))
    table = warehouse.for_run("nightly").table("numbers")
    metrics = [
        table.append(spark.range(5, 7), top=F.max("id")).metrics for _ in range(2)
    ]
    assert metrics == [{"count": 2, "top": 6}] * 2
    assert_rows_equal(table.read(), [(0,), (5,), (6,)])
    assert_rows_equal(table.read_before_run(), [(0,)])
    with pytest.raises(ValueError, match="run id"):
        warehouse.for_run("../elsewhere")


def test_seed_is_read_in_place_until_replaced(spark, tmp_path):
    seed_dir = create_data_dir(tmp_path / "data", depositor_labels=[("a", "old", None)])
    table = Warehouse.at(spark, tmp_path / "out", seed_dir).table("depositor_labels")
    table.append(create_df(spark, "depositor_labels", [("b", "new", None)]))
    assert_rows_equal(table.read(), [("a", "old", None), ("b", "new", None)])
    table.replace(create_df(spark, "depositor_labels", []))
    assert_rows_equal(table.read(), [])
    assert_rows_equal(
        read_table(spark, seed_dir, "depositor_labels"), [("a", "old", None)]
    )
    with pytest.raises(FileNotFoundError):
        Warehouse.at(spark, tmp_path / "out", tmp_path / "mistyped")


def test_supports_partitioned_input_tables(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.001")
    for name, column in {"feed_responses": "feed", "validator_info": "status"}.items():
        read_table(spark, sample_dir, name).write.partitionBy(column).parquet(
            table_path(tmp_path, name)
        )
    appended_df = load_validator_info(spark, tmp_path, output_dir=tmp_path / "out")
    assert_tables_equal(appended_df, load_validator_info(spark, sample_dir))
    stored_df = (
        Warehouse.at(spark, tmp_path / "out", tmp_path).table("validator_info").read()
    )
    assert_tables_equal(
        stored_df, read_table(spark, sample_dir, "validator_info").union(appended_df)
    )
    assert_tables_equal(
        stream_deposits(spark, tmp_path), stream_deposits(spark, sample_dir)
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = "hdfs://shared/checkpoints/"
    assert new_scratch_path(cluster_session, "trial").startswith(
        "hdfs://shared/checkpoints/trial-"
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "trial")


PUBLISHED = [
    ("Alder ", 1, 0.045),
    ("Alder ", 1, 0.045),
    ("", -7, None),
    (None, None, -0.0002),
    ("名前", 900, 0.0),
]
