"""Tests for benchmark decontamination: exact edit distances, target recall and edge cases."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from stakelens.llm.cgk import LANE_BYTES, edit_distance_lower_bound, substring_distance
from stakelens.llm.decontamination import (
    MatchConfig,
    build_index,
    build_contamination_report,
    find_leaks,
    remove_contaminated_docs,
)
from stakelens.llm.jobs import flag_benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, create_df, collect_rows, get_sample_dir

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    generate_text(("item", i), num_words, language)
    for i, num_words in enumerate((8, 20, 45, 400))
    for language in SYLLABLES
]


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def reference_normalize_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


@pytest.fixture(scope="module")
def index():
    return build_index(
        [Row(item_id=i, text=text) for i, text in enumerate(BENCHMARK_ITEMS)],
        MatchConfig(),
    )


@settings(max_examples=500, deadline=None)
@given(st.text("abé", min_size=1, max_size=70), st.text("abé", max_size=90))
def test_substring_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@settings(max_examples=500, deadline=None)
@given(st.text("abcé", min_size=1, max_size=40), st.text("abcé", max_size=50))
def test_lower_bound_never_exceeds_edit_distance(pattern, text):
    assert edit_distance_lower_bound(pattern, text) <= reference_edit_distance(
        pattern, text
    )


def test_lower_bound_prunes_unrelated_text():
    assert edit_distance_lower_bound(
        BENCHMARK_ITEMS[3], generate_text(1, 26)
    ) > MatchConfig().max_edit_rate * len(BENCHMARK_ITEMS[3])


def test_finds_exact_matches_at_any_lane_offset(index):
    offsets = [*range(5), *range(LANE_BYTES - 20, LANE_BYTES + 20)]
    for offset in offsets:
        item_id = offset % len(BENCHMARK_ITEMS)
        assert index.search(
            pa.array([f"{'z' * offset} {BENCHMARK_ITEMS[item_id]}"])
        ) == {(0, item_id): 0}


def test_fuzzy_matches_meet_target_recall_with_exact_distances(index):
    # Build synthetic copies of the benchmark items with deliberate random edits.
    rng, texts = random.Random(3), []
    for row_idx in range(600):
        characters = list(BENCHMARK_ITEMS[row_idx % len(BENCHMARK_ITEMS)])
        for pos in rng.sample(range(len(characters)), int(0.05 * len(characters))):
            characters[pos] = rng.choice(["", "h", characters[pos] + "h"])
        texts.append(
            f"{generate_text(row_idx, 15)} {''.join(characters)} {generate_text(-row_idx, 15)}"
        )
    matches = index.search(pa.array(texts))
    assert all(
        item_id == row_idx % len(BENCHMARK_ITEMS) for row_idx, item_id in matches
    )
    assert len(matches) >= 0.93 * len(texts)
    for (row_idx, item_id), edits in list(matches.items())[:20]:
        assert edits == substring_distance(
            BENCHMARK_ITEMS[item_id], reference_normalize_text(texts[row_idx])
        )


def test_stricter_recall_target_requires_more_walks(index):
    items = [Row(item_id=i, text=text) for i, text in enumerate(BENCHMARK_ITEMS[:9])]
    assert len(
        build_index(items, MatchConfig(recall_edit_rate=0.12, target_recall=0.98)).walks
    ) > len(index.walks)


def test_ignores_partial_items_and_items_split_across_documents(index):
    halves = [
        half
        for item in BENCHMARK_ITEMS
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    assert (
        index.search(pa.array(halves + [generate_text(i, 500) for i in range(200)]))
        == {}
    )


def test_sample_leaks_match_brute_force_search(spark):
    items = {
        row["item_id"]: reference_normalize_text(row["text"])
        for row in read_sample_rows("benchmark")
    }
    texts = {
        row["doc_id"]: reference_normalize_text(row["text"])
        for row in read_sample_rows("documents")
    }
    report_rows = collect_rows(flag_benchmark_leaks(spark, get_sample_dir("sf0.01")))
    assert len(report_rows) == len(texts)
    assert 0 < np.mean([contaminated for _, contaminated, *_ in report_rows]) < 0.1
    for doc_id, contaminated, item_ids, edits in report_rows:
        assert {
            item_id for item_id, item in items.items() if item in texts[doc_id]
        } <= set(item_ids)
        distances = {
            item_id: substring_distance(items[item_id], texts[doc_id])
            for item_id in item_ids
        }
        assert all(
            distance <= 0.15 * len(items[item_id])
            for item_id, distance in distances.items()
        )
        assert (contaminated, edits) == (
            bool(item_ids),
            min(distances.values(), default=None),
        )


def test_finds_leaks_across_benchmark_blocks_ignoring_formatting(spark):
    texts = [
        f"{generate_text(1, 100_000)} {BENCHMARK_ITEMS[3]}",
        BENCHMARK_ITEMS[4].upper().replace(" ", ",\n “") + f" | {BENCHMARK_ITEMS[8]}",
        generate_text(2),
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, list(enumerate(BENCHMARK_ITEMS[:9]))),
        items_per_block=4,
    )
    assert_rows_equal(
        leaks_df["doc_id", "item_id", "edits"], [(0, 3, 0), (1, 4, 0), (1, 8, 0)]
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, BENCHMARK_ITEMS[3])] * 2
        + [(2, BENCHMARK_ITEMS[3]), (None, BENCHMARK_ITEMS[4]), (3, None), (4, "one")],
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "clean"), (50, "clean")]
    docs_df = create_documents_df(
        spark,
        [
            *clean_rows,
            (50, BENCHMARK_ITEMS[3]),
            (50, BENCHMARK_ITEMS[3]),
            (None, BENCHMARK_ITEMS[4]),
        ],
    ).withColumn("leak_key", F.lit(1))
    decontaminated_df = remove_contaminated_docs(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_rows_equal(decontaminated_df["doc_id", "text"], clean_rows)
    flagged_df = build_contamination_report(docs_df, benchmark_df).filter(
        "contaminated"
    )
    assert_rows_equal(
        flagged_df.selectExpr("doc_id", "string(item_ids)"),
        [(50, "[1, 2]")] * 3 + [(None, "[]")] * 2,
    )


def test_handles_empty_tables(spark):
    assert build_contamination_report(
        create_documents_df(spark, []),
        create_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEMS[3])]),
    ).isEmpty()
    assert remove_contaminated_docs(
        create_documents_df(spark, BENCHMARK_ITEMS),
        create_df(spark, BENCHMARK_SCHEMA, []),
    ).count() == len(BENCHMARK_ITEMS)
