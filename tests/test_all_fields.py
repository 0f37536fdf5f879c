"""Tests for loading feeds without a declared schema. The edge-case and malformed response bodies are synthetic."""

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow.parquet as pq
import pytest

from stakelens.loads import all_fields
from stakelens.loads.jobs import load_all_fields
from tests.dirty_tables import DirtyTableGenerator
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    day,
    create_df,
    make_responses,
    make_query_result_body,
    get_sample_dir,
    stopping_before,
)


def reference_feed_rows(feed: str, body: str | None) -> list[dict]:
    try:
        parsed = json.loads(body, parse_int=Decimal, parse_float=Decimal)
        if feed in ("validator_info", "validator_performance"):
            parsed = (
                parsed["data"] if isinstance(parsed["data"], list) else [parsed["data"]]
            )
        elif feed != "blocks":
            parsed = (
                parsed["state"] == "QUERY_STATE_COMPLETED" and parsed["result"]["rows"]
            )
    except (ValueError, TypeError, KeyError):
        return []
    return (
        [row for row in parsed if isinstance(row, dict)]
        if isinstance(parsed, list)
        else []
    )


def reference_amounts(row: dict, prefix: str = ""):
    for name, value in row.items():
        if isinstance(value, dict):
            yield from reference_amounts(value, f"{prefix}{name}.")
        elif isinstance(value, Decimal):
            yield prefix + name, "number", value.quantize(
                Decimal("1e-9"), ROUND_HALF_UP
            )
        elif isinstance(value, bool):
            yield prefix + name, "boolean", int(value)
        elif value is not None:
            yield prefix + name, "string" if isinstance(value, str) else "array", len(
                value
            )


def reference_field_report(responses: list[tuple]) -> list[tuple]:
    run_timestamps = defaultdict(list)
    totals = defaultdict(int)
    with localcontext(prec=60):
        for _, feed, run_at, body in responses:
            for row in reference_feed_rows(feed, body):
                for field, json_type, amount in reference_amounts(row):
                    run_timestamps[feed, field, json_type].append(run_at)
                    totals[feed, field, json_type] += amount
    return [
        (*key, len(run_timestamps[key]), min(run_timestamps[key]), totals[key])
        for key in run_timestamps
    ]


def load_and_report_fields(warehouse, responses: list[tuple]):
    all_fields.append_all_fields(
        warehouse, create_df(warehouse.spark, "feed_responses", responses)
    )
    return all_fields.build_field_report(warehouse)


def test_sample_report_matches_reference_parser(spark):
    rows = pq.read_table(
        f"{get_sample_dir('sf0.01')}/feed_responses.parquet"
    ).to_pylist()
    responses = [
        (row["response_id"], row["feed"], row["run_at"], row["body"]) for row in rows
    ]
    assert_rows_equal(
        load_all_fields(spark, get_sample_dir("sf0.01")),
        reference_field_report(responses),
    )


def test_dirty_responses_are_loaded_exactly_once_after_job_failure(warehouse):
    responses = DirtyTableGenerator(seed=3).tables()["feed_responses"]
    with stopping_before("fields_of_deposits"):
        load_and_report_fields(warehouse, responses[::2])
    assert_rows_equal(
        load_and_report_fields(warehouse, responses), reference_field_report(responses)
    )


def test_handles_edge_case_names_deep_nesting_and_high_precision_numbers(warehouse):
    edge_case_row = {
        "a": 1,
        "A": 2,
        "": "é🙂",
        "a`b: %41": True,
        "run_at": [[], {"x": 1}],
        "n.m": 3,
        "n": {"m": 4, "o": {}},
    }
    body_template = '[{"x": 1.23456789123456789e8, "y": {"z": {"w": -5E-10}}, "s": "\\" 1e5", "v": 0.%s5, "x": 2e0}]'
    responses = make_responses(
        ("blocks", 1, [edge_case_row, {}]),
        ("blocks", 2, body_template % ("3" * 50)),
        ("blocks", 2, '[{"long": 1.23456789123456789e8, "list": [1e3, 2]}]'),
        *[
            ("blocks", 1, body)
            for body in ('[{"x": 01e5}]', '[{"x": 1e}]', "[{1e5: 1}]", '[{"x": 1e5.5}]')
        ],
        *[
            (feed, 3, make_query_result_body({"level": 7}))
            for feed in ("Blocks", "", "../up", "x" * 400)
        ],
        ("no_fields", 1, make_query_result_body({"gone": None})),
    )
    assert_rows_equal(
        load_and_report_fields(warehouse, responses), reference_field_report(responses)
    )
    tables = all_fields.read_feed_tables(warehouse)
    assert (tables["blocks"].count(), tables["no_fields"].count()) == (4, 1)
    assert_rows_equal(
        tables["blocks"].select("`list:array`").filter("`list:array` is not null"),
        [("[1e3,2]",)],
    )


def test_new_field_evolves_schema_and_overflow_yields_null_total(warehouse):
    responses = make_responses(
        ("blocks", 1, '[{"slot": 9e28}]'),
        ("blocks", 2, '[{"slot": 9e28, "fee": {"max": 1e40}}]'),
    )
    load_and_report_fields(warehouse, responses[:1])
    expected = [
        ("blocks", "slot", "number", 2, day(1), None),
        ("blocks", "fee.max", "number", 1, day(2), None),
    ]
    assert_rows_equal(load_and_report_fields(warehouse, responses), expected)
    blocks_df = all_fields.read_feed_tables(warehouse)["blocks"]
    assert_rows_equal(
        blocks_df.select("response_id", "`fee.max:number`.text"),
        [(0, None), (1, "1e40")],
    )


def test_exceeding_column_limit_raises_instead_of_dropping_fields(
    warehouse, monkeypatch
):
    monkeypatch.setattr(all_fields, "MAX_COLUMNS", 2)
    with pytest.raises(ValueError, match="nothing was loaded"):
        load_and_report_fields(
            warehouse, make_responses(("blocks", 1, [{"a": 1, "b": 2, "c": 3}]))
        )
    assert not all_fields.read_feed_tables(warehouse)


def test_empty_input_returns_empty_report(spark, tmp_path):
    report_df = load_all_fields(spark, create_data_dir(tmp_path))
    assert report_df.isEmpty()
    assert report_df.dtypes[-1] == ("control_total", "decimal(38,9)")
