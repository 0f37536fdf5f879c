"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from stakelens.analytics import jobs as analytics
from stakelens.analytics.luck import get_active_epoch_ranges
from stakelens.loads import jobs as loads
from stakelens.sources import feeds
from stakelens.sources.tables import read_table
from stakelens.staging.peers import node_clients
from tests.support import assert_rows_equal, create_df, get_sample_dir, settings


def get_physical_plan(df) -> str:
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with settings(df.sparkSession, large_table_conf):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        loads.unmapped_ips,
        analytics.apr_by_entity,
        analytics.rolling_client_share,
        analytics.forecast_client_share,
        analytics.validator_client_history,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas",
        get_physical_plan(job(spark, get_sample_dir("sf0.001"))),
    )


@pytest.mark.parametrize(
    "common_key, sharing, owner_shuffles",
    [("0x0", 2, 1), (None, 2, 1), ("0x0", 300, 2), (None, 300, 2)],
)
def test_pubkey_owners_are_shuffled_twice_only_for_skewed_keys(
    spark, common_key, sharing, owner_shuffles
):
    # The public keys and addresses are synthetic.
    pubkeys = [common_key if index < sharing else f"0x{index}" for index in range(1000)]
    records = [(index, pubkey, None, 3, 7) for index, pubkey in enumerate(pubkeys)]
    epoch_ranges_df = get_active_epoch_ranges(
        create_df(
            spark,
            "validator_info",
            [*records, *[records[-1]] * 1000, (None, "0x0", None, 3, 7)],
        ),
        create_df(
            spark,
            "deposits",
            [(1, None, "0xa", pubkey) for pubkey in ("0x0", "0x0", "0x999", None)],
        ),
        create_df(spark, "depositor_labels", [("0xa", "Pool")]),
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:pubkey|validator)#",
                get_physical_plan(epoch_ranges_df),
            )
        )
        == 1 + owner_shuffles
    )
    entities = [
        "Pool" if pubkey in ("0x0", "0x999") else "Unknown" for pubkey in pubkeys
    ]
    assert_rows_equal(
        epoch_ranges_df,
        [(index, entity, 3, 7) for index, entity in enumerate(entities)],
    )


def test_monthly_top_depositors_are_limited_before_shuffle(spark):
    plan = get_physical_plan(analytics.top_depositors(spark, get_sample_dir("sf0.001")))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    "feed",
    [feeds.BLOCKS, feeds.VALIDATOR_INFO, feeds.DEPOSITS],
    ids=lambda feed: feed.name,
)
def test_response_bodies_are_parsed_once_and_never_shuffled(spark, feed):
    feed_df = feeds.extract_feed_rows(
        read_table(spark, get_sample_dir("sf0.001"), "feed_responses"), feed
    )
    plan = get_physical_plan(feed_df.where(feed_df[feed.schema.names[0]] > 5))
    assert plan.count("parseJson") == 1
    assert f"EqualTo(feed,{feed.name})" in plan
    assert "Exchange" not in plan


def test_pages_are_parsed_once_even_when_filtered(spark):
    clients_df = node_clients(
        read_table(spark, get_sample_dir("sf0.001"), "node_pages")
    )
    assert (
        get_physical_plan(clients_df.where("client_name <> ''")).count(
            "regexp_replace(html"
        )
        == 1
    )
