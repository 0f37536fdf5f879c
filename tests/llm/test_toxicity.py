"""Tests for the toxicity classifier: held-out performance, shared subwords and edge cases."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from stakelens.llm.jobs import score_toxicity
from stakelens.llm.tables import read_corpus_table
from stakelens.llm.toxicity import TrainingConfig, fit_toxicity_model, with_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_dir,
    create_documents_df,
    assign_fold,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_tables_equal, create_df, collect_rows, get_sample_dir

LABEL_SCHEMA = "doc_id long, toxic int"

# Nonsense words used as synthetic insults.
INSULTS = ("blatherwomp", "snivelcrud", "wretchfuzz")


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        generate_text(i, 40) + f" {INSULTS[i % 3]}" * (i % 4 == 0) for i in range(240)
    ]
    return create_documents_df(spark, texts), create_df(
        spark, LABEL_SCHEMA, [(i, int(i % 4 == 0)) for i in range(240)]
    )


def scores(spark, model, texts: list) -> list[float]:
    return [
        score
        for _, score in sorted(
            collect_rows(
                with_toxicity(create_documents_df(spark, texts), model)[
                    "doc_id", "toxicity"
                ]
            )
        )
    ]


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_held_out_f1_score_meets_minimum(spark, scale, least):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", scale)
    }
    scored_rows = collect_rows(score_toxicity(spark, get_sample_dir(scale)))
    assert len(scored_rows) == len(read_sample_rows("documents", scale))
    assert all(
        is_held_out == (assign_fold(doc_id, 4) == 2) and prediction == (score >= 0.3)
        for doc_id, is_held_out, score, prediction in scored_rows
    )
    eval_pairs = [
        (labels_by_id[doc_id], prediction)
        for doc_id, is_held_out, _, prediction in scored_rows
        if is_held_out and doc_id in labels_by_id
    ]
    assert 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs)) >= least


def test_held_out_labels_and_extra_columns_do_not_affect_scores(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.001")
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    )
    modified_dir = create_corpus_dir(
        tmp_path,
        documents=docs_df.orderBy("text")["doc_id", "text"],
        labels=flipped_labels_df,
    )
    assert_tables_equal(
        score_toxicity(spark, modified_dir), score_toxicity(spark, sample_dir)
    )


def test_subword_embeddings_generalise_to_unseen_misspellings(spark, labelled):
    suffixes = ["", " blatherwommp", " SNIVELKRUD!", " wrretchfuzz"]
    clean_score, *misspelled_scores = scores(
        spark,
        fit_toxicity_model(*labelled),
        [generate_text("new", 20) + suffix for suffix in suffixes],
    )
    assert clean_score < 0.1
    assert min(misspelled_scores) > 0.5


def test_model_trained_on_capped_sample_separates_classes(spark, labelled):
    model = fit_toxicity_model(
        *labelled, TrainingConfig(max_rows_per_label=55, max_bytes_per_label=14_000)
    )
    clean_score, toxic_score = scores(
        spark,
        model,
        [generate_text("new", 40), f"{generate_text('new', 40)} {' '.join(INSULTS)}"],
    )
    assert clean_score < 0.3 < toxic_score


def test_every_edge_case_row_is_scored(spark, labelled):
    docs_df, labels_df = labelled
    dirty_labels_df = create_df(
        spark, LABEL_SCHEMA, [(None, 1), (1, None), (1, 7), (0, 0), (999, 1)]
    )
    model = fit_toxicity_model(docs_df.union(docs_df), labels_df.union(dirty_labels_df))
    actual = scores(spark, model, EDGE_CASE_TEXTS)
    assert actual[0] == actual[1] == actual[2]
    assert all(0 <= score < 0.3 for score in actual)

    colliding_df = create_documents_df(spark, [(None, INSULTS[0])] * 2).withColumn(
        "toxicity", F.lit("old")
    )
    assert [
        row.toxicity > 0.5 for row in with_toxicity(colliding_df, model).collect()
    ] == [True, True]
    assert with_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(0, 0), (1, 0)], 0), ([(0, 1)], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    model = fit_toxicity_model(
        create_documents_df(spark, ["a b", None]),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    assert scores(spark, model, ["a b", "other", None]) == pytest.approx(
        [expected] * 3, abs=0.01
    )


def test_long_texts_do_not_displace_short_texts_from_training_sample(spark):
    texts = [generate_text(i, 3000 if i % 4 < 2 else 10) for i in range(40)]
    labels_df = create_df(spark, LABEL_SCHEMA, [(i, i % 2) for i in range(40)])
    with mock.patch("stakelens.llm.toxicity.fit_sample") as mock_fit:
        fit_toxicity_model(
            create_documents_df(spark, texts),
            labels_df,
            TrainingConfig(max_bytes_per_label=30_000),
        )
    assert [len(sample) for sample in mock_fit.call_args.args[0]] == [11, 11]
