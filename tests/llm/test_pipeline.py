"""Tests for the corpus pipeline: every stage is applied, and clean documents pass through unchanged."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stakelens.llm.tables import load_tokenizer_definition
from stakelens.sources.folders import snapshot
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_dir,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, collect_rows

BENCHMARK_ITEM = generate_text("item", 30)
LETTER = generate_text(23) + " ka lo" * 5

CLEAN_DOCUMENTS = [
    (i, generate_text(i, language=language), language)
    for i, language in enumerate(["north", "south"] * 5)
]
# Synthetic documents, one to trigger each cleaning stage.
DIRTY_DOCUMENTS = [
    (20, "12 34 ...", "north"),
    (21, f"{generate_text(0)} kalo", "north"),
    (22, f"{generate_text(22)} {BENCHMARK_ITEM} {generate_text(-22)}", None),
    (23, f"{LETTER} Zyxwell ann@mail.example", "north"),
]


def create_corpus_with_benchmark(spark, path, rows: list) -> str:
    benchmark_df = create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    return create_corpus_dir(
        path, documents=create_documents_df(spark, rows), benchmark=benchmark_df
    )


def test_sequences_contain_exactly_the_clean_and_masked_texts(spark, tmp_path):
    packed_df = corpus_pipeline.run_pipeline(
        spark,
        create_corpus_with_benchmark(
            spark, tmp_path, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS
        ),
    )
    token_ids_by_doc = {}
    for doc_id, _, token_bytes in sorted(
        collect_rows(packed_df["doc_id", "start", "ids"])
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == {doc_id: text for doc_id, text, _ in CLEAN_DOCUMENTS} | {
        23: f"{LETTER} [REMOVED] [EMAIL]"
    }


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    data_dir = create_corpus_with_benchmark(spark, tmp_path, [])
    edge_case_rows = [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, generate_text("no id"))
    ]
    extra_columns = {
        name: F.lit("own")
        for name in ("language", "sanitised", "score", "kept", "component_id", "ids")
    }
    docs_df = create_documents_df(
        spark, CLEAN_DOCUMENTS * 2 + DIRTY_DOCUMENTS + edge_case_rows
    ).withColumns(extra_columns)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_id in zip(cleaning_stages, (20, 21, 22, None), strict=True):
        result_df = snapshot(stage(spark, docs_df, data_dir)).rows
        assert result_df.dtypes == docs_df.dtypes
        expected = [
            (doc_id, "own", "own")
            for doc_id, *_ in CLEAN_DOCUMENTS + DIRTY_DOCUMENTS
            if doc_id != dropped_id
        ]
        assert_rows_equal(
            result_df.filter("doc_id < 100")[
                "doc_id", "language", "sanitised"
            ].distinct(),
            expected,
        )
    assert_rows_equal(
        result_df.filter("n_chars = length(text)").select("doc_id"), [(23,)]
    )
    assert pack(spark, docs_df, data_dir).filter("start = 0").count() == docs_df.count()


def test_language_filter_keeps_texts_with_letters_in_unlabeled_corpus(spark):
    result_df = corpus_pipeline.keep_known_languages(
        spark, create_documents_df(spark, [generate_text(0), "12", None]), "unused"
    )
    assert_rows_equal(result_df.select("doc_id"), [(0,)])


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, create_corpus_with_benchmark(spark, tmp_path, [])
    ).isEmpty()
