"""Test text scores against a reference context-tree weighting implementation, and the word baseline against SQL."""

import math
from collections import defaultdict
from fractions import Fraction
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stakelens.llm.jobs import score_code_length
from stakelens.llm.language_model import score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_dir,
    create_documents_df,
    assign_fold,
    generate_text,
    run_reference_query,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    collect_rows,
    get_sample_dir,
)


def extract_bit_contexts(text: str | None, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (bit prefix within the byte, context, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    return [
        (
            f"{data[byte_idx]:08b}"[:bit_idx],
            data[byte_idx - depth : byte_idx][::-1],
            int(f"{data[byte_idx]:08b}"[bit_idx]),
        )
        for byte_idx in range(depth, len(data))
        for bit_idx in range(8)
    ]


def weighted_probability(events: list[tuple[bytes, int]]) -> Fraction:
    kt_estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


def reference_score(train_texts: list, text: str | None, depth: int) -> float:
    events_by_prefix = defaultdict(list)
    for prefix, *event in (
        bit_context
        for train_text in train_texts
        for bit_context in extract_bit_contexts(train_text, depth)
    ):
        events_by_prefix[prefix].append(event)
    return sum(
        math.log10(
            weighted_probability([*events_by_prefix[prefix], event])
            / weighted_probability(events_by_prefix[prefix])
        )
        for prefix, *event in extract_bit_contexts(text, depth)
    )


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_recursive_reference(spark, monkeypatch, depth):
    monkeypatch.setattr("stakelens.llm.language_model.GRAMS_PER_STEP", 3)
    train_texts = [
        "abracadabra abracadabra",
        "a cab, a bar",
        "é名\x00",
        "",
        "abracadabra abracadabra",
    ]
    texts = [*train_texts, "cadabra", "Zzz?", None]
    scores_df = score_texts(
        create_documents_df(spark, texts), F.col("doc_id") < len(train_texts), depth
    )
    expected = [reference_score(train_texts, text, depth) for text in texts]
    assert [
        score for _, score in sorted(collect_rows(scores_df["doc_id", "score"]))
    ] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_baseline_matches_reference_query(spark, tmp_path, source):
    edge_case_df = create_documents_df(spark, EDGE_CASE_TEXTS * 2)
    data_dir = (
        get_sample_dir("sf0.01")
        if source == "sample"
        else create_corpus_dir(tmp_path, documents=edge_case_df)
    )
    folds = pa.table(
        {
            "doc_id": range(1000),
            "held_out": [assign_fold(doc_id, 7) == 2 for doc_id in range(1000)],
        }
    )
    expected = run_reference_query("word_model_scores", data_dir, folds=folds)
    assert_tables_equal(
        score_code_length(spark, data_dir).select(expected.column_names), expected
    )


def test_held_out_bits_per_byte_is_lower_with_more_data_and_in_training_language(spark):
    docs_df = create_documents_df(
        spark,
        [
            (-1, generate_text("new", language="south")),
            *((i, generate_text(i)) for i in range(210)),
        ],
    )

    def compute_bits_per_byte(max_train_id: int) -> tuple[float, float]:
        bpb_by_doc = dict(
            collect_rows(
                score_texts(docs_df, F.col("doc_id").between(10, max_train_id))[
                    "doc_id", "bits_per_byte"
                ]
            )
        )
        return mean(bpb_by_doc[doc_id] for doc_id in range(10)), bpb_by_doc[-1]

    (small_train_bpb, _), (large_train_bpb, unseen_language_bpb) = (
        compute_bits_per_byte(10),
        compute_bits_per_byte(209),
    )
    assert large_train_bpb < 2 < 8 < unseen_language_bpb
    assert large_train_bpb < small_train_bpb


def test_scores_are_independent_of_block_size_and_partitioning(spark):
    docs_df = create_documents_df(spark, [generate_text(i) for i in range(60)])
    is_train = F.col("doc_id") % 3 > 0
    assert_tables_equal(
        score_texts(docs_df.repartition(7), is_train, block_bytes=1500),
        score_texts(docs_df, is_train),
    )


def test_handles_duplicates_nulls_column_name_collisions_and_empty_training_set(spark):
    docs_df = create_documents_df(spark, [(None, "a b")] * 3).withColumns(
        {name: F.lit(1) for name in ("block", "key", "score")}
    )
    assert_rows_equal(
        score_texts(docs_df, F.lit(True))[
            "doc_id", "n_tokens", "n_known", "train_tokens"
        ],
        [(None, 3, 3, 9)] * 3,
    )
    untrained_scores = collect_rows(
        score_texts(docs_df, F.col("doc_id") > 0)[
            "n_known", "base_score", "bits_per_byte"
        ]
    )
    assert untrained_scores == [(0, 0, pytest.approx(8))] * 3
    assert score_texts(create_documents_df(spark, []), F.lit(True)).isEmpty()
    with pytest.raises(ValueError, match="depth"):
        score_texts(docs_df, F.lit(True), depth=7)
