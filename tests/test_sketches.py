"""Tests that sketch estimates stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from stakelens.analytics import jobs, sketches
from tests.dirty_tables import DirtyTableGenerator
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    create_df,
    collect_rows,
    run_sql,
    get_sample_dir,
)


@pytest.fixture(scope="module", params=["sample", "dirty", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_dir("sf0.1")
    tables = DirtyTableGenerator(seed=3).tables() if request.param == "dirty" else {}
    return create_data_dir(tmp_path_factory.mktemp(request.param), **tables)


def test_active_proposers(spark, data_dir):
    query = """
        SELECT period, predicted_client, count(*), count(DISTINCT proposer_index)
        FROM (SELECT *, unnest(['all', strftime(to_timestamp(1606824023 + 12 * slot), '%Y-%m-01')]) AS period
              FROM block_proposals WHERE proposer_index + slot IS NOT NULL AND predicted_client IS NOT NULL)
        GROUP BY ALL
    """
    exact = sorted(collect_rows(run_sql(query, data_dir)))
    estimated = sorted(collect_rows(jobs.approx_active_proposers(spark, data_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_late_block_sketches_merge_with_existing_sketches(spark):
    existing_df = create_df(spark, "block_proposals", [(1, 1, "A"), (2, 2, "A")])
    late_df = create_df(spark, "block_proposals", [(2, 3, "A"), (3, 4, "A")])
    daily_df = sketches.build_daily_proposer_sketches(existing_df).union(
        sketches.build_daily_proposer_sketches(late_df)
    )
    assert_rows_equal(
        sketches.estimate_active_proposers(daily_df),
        [("2020-12-01", "A", 4, 3), ("all", "A", 4, 3)],
    )


def test_reward_percentiles(spark, data_dir):
    estimated = sorted(collect_rows(jobs.approx_reward_percentiles(spark, data_dir)))
    for days, column in sketches.REWARD_COLUMNS.items():
        values = (
            run_sql(f"SELECT {column} FROM validator_performance ORDER BY 1", data_dir)[
                0
            ]
            .drop_null()
            .to_pylist()
        )
        rows = [row[1:] for row in estimated if row[0] == days]
        assert [row[:2] for row in rows] == [
            (percentile, len(values)) for percentile in range(1, 100) if values
        ]
        assert [reward for *_, reward in rows] == sorted(reward for *_, reward in rows)
        for percentile, count, reward in rows:
            min_rank = bisect_left(values, reward) + 1
            max_rank = bisect_right(values, reward)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance
            )


def assert_heavy_depositors(actual: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {depositor for depositor, *_ in actual} >= {
        key for key, count in counts.items() if count > 0.005 * total
    }
    for depositor, estimate, total_rows in actual:
        assert total_rows == total
        assert counts[depositor] >= 0.004 * total
        assert abs(estimate - counts[depositor]) <= 0.001 * total


def test_heavy_depositors(spark, data_dir):
    depositors = (
        run_sql("SELECT '0x' || depositor[3:] FROM deposits", data_dir)[0]
        .drop_null()
        .to_pylist()
    )
    assert_heavy_depositors(
        collect_rows(jobs.approx_heavy_depositors(spark, data_dir)), Counter(depositors)
    )


def test_heavy_depositors_when_sketch_capacity_is_exceeded(spark):
    counts = Counter(
        {
            "hot": 60_000,
            "just above": 915,
            "too light": 720,
            **{f"lone{n}": 1 for n in range(120_000)},
        }
    )
    depositors = random.Random(0).sample(list(counts.elements()), counts.total())
    deposits_df = create_df(
        spark, "depositor string", [(depositor,) for depositor in depositors]
    )
    assert_heavy_depositors(
        collect_rows(sketches.find_frequent_depositors(deposits_df)), counts
    )
