"""Tests for language identification: held-out accuracy, mixed-language text and edge cases."""

import pytest
from pyspark.sql import functions as F

from stakelens.llm.jobs import identify_languages
from stakelens.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_profiles,
    with_language,
)
from stakelens.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_corpus_dir,
    create_documents_df,
    assign_fold,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_tables_equal, collect_rows, get_sample_dir


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, generate_text(i, 200, language), language)
        for i, language in enumerate([*SYLLABLES] * 10 + ["north"])
    ]
    return fit_language_profiles(
        create_documents_df(
            spark, [*rows, (None, None, "north"), (1, "unlabelled", None)]
        )
    )


def predict_languages(spark, profiles, texts: list) -> list:
    return [
        row.language
        for row in with_language(create_documents_df(spark, texts), profiles)
        .orderBy("doc_id")
        .collect()
    ]


def test_predicts_language_of_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    predictions = collect_rows(identify_languages(spark, get_sample_dir("sf0.01")))
    assert sorted(doc_id for doc_id, *_ in predictions) == sorted(labels)
    assert all(
        held_out == (assign_fold(doc_id, 4) == 2) and 0 <= score <= 1
        for doc_id, held_out, _, score, _ in predictions
    )
    is_correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, *_ in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.001")
    masked_lang = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    masked_dir = create_corpus_dir(
        tmp_path, documents=docs_df.withColumn("lang", masked_lang)
    )
    assert_tables_equal(
        identify_languages(spark, masked_dir), identify_languages(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "words, shares",
    [
        ({"south": 300}, {"south": 1}),
        ({"north": 299, "east": 1}, {"north": 1}),
        ({"north": 90, "east": 210}, {"east": 0.7, "north": 0.3}),
        (
            {"north": 150, "south": 90, "east": 60},
            {"north": 0.5, "south": 0.3, "east": 0.2},
        ),
        ({"north": 30_000, "south": 70_000}, {"south": 0.7, "north": 0.3}),
    ],
)
def test_mixture_includes_only_languages_whose_gain_exceeds_penalty(
    spark, profiles, words, shares
):
    text = " ".join(
        generate_text("new", count, language) for language, count in words.items()
    )
    for prediction in predict_languages(spark, profiles, [text, text.upper()]):
        assert [component.lang for component in prediction.mixture] == list(shares)
        assert dict(prediction.mixture) == pytest.approx(shares, abs=0.02)
        assert (prediction.lang, prediction.score) == (
            prediction.mixture[0].lang,
            pytest.approx(prediction.mixture[0].share, abs=1e-6),
        )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, profiles
):
    *predictions, unknown_script_prediction = predict_languages(
        spark, profiles, [*EDGE_CASE_TEXTS, "🙂 ½ …", "名前"]
    )
    for text, prediction in zip([*EDGE_CASE_TEXTS, ""], predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES
        else:
            assert tuple(prediction) == ("und", 0, [])
    assert unknown_script_prediction.score < 0.4


def test_handles_empty_tables_duplicates_and_column_name_collisions(spark, profiles):
    assert with_language(create_documents_df(spark, []), profiles).isEmpty()
    assert list(
        map(
            tuple,
            predict_languages(
                spark, fit_language_profiles(create_documents_df(spark, [])), ["text"]
            ),
        )
    ) == [("und", 0, [])]
    docs_df = create_documents_df(
        spark, [(None, generate_text(1, 9, "east"))] * 2
    ).withColumn("language", F.lit(1))
    assert [
        row.language.lang for row in with_language(docs_df, profiles).collect()
    ] == ["east"] * 2


def test_rejects_too_many_distinct_language_labels(spark):
    with pytest.raises(ValueError, match="lang"):
        fit_language_profiles(
            create_documents_df(
                spark, [(i, "text", str(i)) for i in range(MAX_LANGUAGES + 1)]
            )
        )
