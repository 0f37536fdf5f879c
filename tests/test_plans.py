"""Test the output and resume behaviour of multi-stage jobs."""

from unittest import mock

import pytest

from stakelens.expected_sql import load_expected_sql
from stakelens.plans.jobs import materialize_marts, refresh_dashboard
from stakelens.sources import feeds
from tests.support import (
    assert_tables_equal,
    day,
    run_sql,
    get_sample_dir,
    stopping_before,
)


@pytest.mark.parametrize(
    "stop, run_id", [("validator_info", None), ("peer_networks", "nightly")]
)
def test_refresh_resumes_after_interruption_in_any_stage(
    spark, warehouse, stop, run_id
):
    data_dir = get_sample_dir("sf0.001")
    with stopping_before(stop):
        refresh_dashboard(spark, data_dir, output_dir=warehouse.root, run_id=run_id)
    resumed_df = refresh_dashboard(
        spark, data_dir, output_dir=warehouse.root, run_id=run_id
    )
    assert_tables_equal(
        resumed_df, run_sql(load_expected_sql("refresh_dashboard"), data_dir)
    )
    assert len(warehouse.table("block_proposals").writes()) == (1 if run_id else 2)


def test_refresh_scans_raw_responses_once(spark):
    with mock.patch.object(
        feeds, "with_document", wraps=feeds.with_document
    ) as parse_spy:
        refresh_dashboard(spark, get_sample_dir("sf0.001"))
    parsed_files = [
        path for call in parse_spy.call_args_list for path in call.args[0].inputFiles()
    ]
    assert parsed_files and not any("feed_responses" in path for path in parsed_files)
