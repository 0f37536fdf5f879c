"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stakelens.llm import near_duplicates
from stakelens.llm.jobs import group_near_duplicates
from stakelens.llm.minhash import Banding, build_shingle_sets
from stakelens.llm.near_duplicates import (
    SimilarityConfig,
    find_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    run_reference_query,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_sample_dir,
    settings,
)


def build_shingles(text: str | None, size: int) -> set:
    words = split_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_deduplicate(texts: list, config: SimilarityConfig) -> list[tuple]:
    shingle_sets, group_ids = [
        build_shingles(text, config.shingle_words) for text in texts
    ], list(range(len(texts)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= config.percent * len(
            shingles_a | shingles_b
        ):
            merged_ids = group_ids[a], group_ids[b]
            group_ids = [
                min(merged_ids) if group_id in merged_ids else group_id
                for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def generate_near_duplicate_texts() -> list[str]:
    """Generate clusters near the similarity threshold, a chain of overlapping windows, and texts with a long shared prefix."""
    rng, texts = random.Random(5), []
    for cluster_id in range(6):
        for copy_idx in range(25):
            words = generate_text(cluster_id, 150).split()
            for pos in rng.sample(range(150), rng.randrange(7)):
                words[pos] = f"edit{copy_idx}"
            texts.append(" ".join(words[: 150 - rng.randrange(8)]))
    chain_words = generate_text("chain", 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 7)]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(('own', i), 1 + i % 30)}"
        for i in range(90)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("words", [6, 60, 3000])
def test_minhash_signatures_approximate_jaccard_similarity(words):
    banding = Banding(32, 8)
    estimates = []
    similarities = []
    for seed in range(40):
        pair = [
            f"{generate_text(seed, words)} {generate_text((seed, side), words // 3)}"
            for side in range(2)
        ]
        signature_a, signature_b = banding.signatures(
            *build_shingle_sets(pa.array(pair), 3)
        )
        shingles_a, shingles_b = (build_shingles(text, 3) for text in pair)
        estimates.append(np.mean(signature_a == signature_b))
        similarities.append(len(shingles_a & shingles_b) / len(shingles_a | shingles_b))
    assert np.mean(estimates) == pytest.approx(np.mean(similarities), abs=0.02)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_banding_bounds_false_negative_rate(similarity):
    banding = Banding.for_similarity(similarity, 1e-4)
    assert (1 - similarity**banding.rows) ** banding.bands <= 1e-4
    assert banding.bands * banding.rows <= 256


def test_sample_groups_match_reference_query(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_tables_equal(
        group_near_duplicates(spark, data_dir),
        run_reference_query("group_near_duplicates", data_dir),
    )


@pytest.mark.parametrize(
    "likeness, broadcast_bytes",
    [(SimilarityConfig(3, 85), "-1"), (SimilarityConfig(), "10m")],
)
def test_finds_duplicate_pairs_missed_by_star_edges(spark, likeness, broadcast_bytes):
    texts = generate_near_duplicate_texts() + EDGE_CASE_TEXTS * 2
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_rows_equal(
            find_duplicate_groups(
                create_documents_df(spark, texts).repartition(5), likeness
            ),
            brute_force_deduplicate(texts, likeness),
        )


def test_threshold_is_inclusive(spark):
    words_a, words_b = ([f"{prefix}{i}" for i in range(100)] for prefix in "ab")
    texts = [
        " ".join(words) for words in (words_a, words_a[:85], words_b, words_b[:84])
    ]
    groups_df = find_duplicate_groups(
        create_documents_df(spark, texts), SimilarityConfig(1, 85)
    )
    assert_rows_equal(
        groups_df["doc_id", "component_id"], [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_finds_large_groups_of_exact_and_near_duplicates(spark):
    texts = [generate_text("exact"), generate_text("other")] * 700 + [
        f"{generate_text('near')} own{i}" for i in range(1500)
    ]
    group_sizes_df = (
        find_duplicate_groups(create_documents_df(spark, texts))
        .groupBy("component_id")
        .count()
    )
    assert_rows_equal(group_sizes_df, [(0, 700), (1, 700), (1400, 1500)])


def test_avoids_all_pairs_comparison_for_clusters_just_below_threshold(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text('template', 200)} {generate_text(i, 22)}" for i in range(300)
    ]
    for copy_idx in range(300):
        words = generate_text("scattered", 200).split()
        for pos in rng.sample(range(200), 4):
            words[pos] = f"edit{copy_idx}"
        texts.append(" ".join(words))
    with mock.patch.object(
        near_duplicates, "_confirmed", wraps=near_duplicates._confirmed
    ) as confirm_spy:
        assert_rows_equal(
            find_duplicate_groups(
                create_documents_df(spark, texts), SimilarityConfig(3, 85)
            ),
            brute_force_deduplicate(texts, SimilarityConfig(3, 85)),
        )
    assert confirm_spy.call_args.args[0].count() < 3 * len(texts)


def test_keeps_one_document_per_group_and_removes_duplicate_rows(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    rows = [
        (-5, text),
        (3, f"{text} more"),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
        (None, text),
        (None, text),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {name: F.lit("own") for name in ("kept", "place", "rows")}
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (-5, text),
        (7, other_text),
        (8, None),
        (9, None),
        (None, text),
        (None, text),
    ]
    assert_rows_equal(
        deduplicated_df["doc_id", "text", "place"], [(*row, "own") for row in expected]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(create_documents_df(spark, [])).isEmpty()
