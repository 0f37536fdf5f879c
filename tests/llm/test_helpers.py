"""Tests for word splitting, per-key counts and the Bloom filter."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakelens.llm.sieve import (
    build_bloom_filter,
    split_by_bloom_filter,
    bloom_left_join,
    bloom_anti_join,
)
from stakelens.llm.tasks import compute_slice_bounds, count_by_key
from stakelens.llm.words import Bags, Words
from stakelens.sources.folders import snapshot
from tests.llm.support import split_words
from tests.support import assert_rows_equal, create_df

TEXTS = st.lists(
    st.text(" \t\n\x00\x1caB.é’É名🙂", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_map_one_to_one(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts])[1:])
    expected = [split_words(text) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_terms_are_split_on_punctuation(texts):
    spans = list(zip(*Words.terms(pa.array(texts)).character_spans()))
    assert spans == [
        match.span() for text in texts for match in re.finditer("[aBéÉ名🙂]+", text)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_character_ngram_counts_match_reference(texts):
    terms = {term for text in texts for term in re.findall("[abé名🙂]+", text.lower())}
    ngrams = Bags.of(pa.array(texts)).character_ngrams(2, 4)
    for size, (_, hashes) in zip((2, 3, 4), ngrams, strict=True):
        expected = Counter(
            f" {term} "[i : i + size]
            for term in terms
            for i in range(len(term) + 3 - size)
        )
        assert sorted(Counter(hashes.tolist()).values()) == sorted(expected.values())


def test_slices_cover_all_texts_in_order():
    texts = pa.array(["a" * size for size in (0, 4, 4, 4, 50, 0, 1)])
    slices = [texts[bounds] for bounds in compute_slice_bounds(texts, 10)]
    assert len(slices) > 2
    assert pa.concat_arrays(slices) == texts


def test_count_by_key_is_exact_when_tasks_flush_partial_counts(spark, monkeypatch):
    monkeypatch.setattr("stakelens.llm.tasks.TALLY_KEYS", 4)

    def count_batch(batch):
        keys = batch["text"].cast(pa.int64()).to_numpy()
        return [(keys, np.ones_like(keys))]

    texts_df = spark.range(0, 35_000, numPartitions=2).select(
        (F.col("id") % 7).cast("string").alias("text")
    )
    assert_rows_equal(
        count_by_key(texts_df, count_batch), [(key, 5_000) for key in range(7)]
    )


@pytest.mark.parametrize("max_slots", [1, 1000])
def test_bloom_joins_are_exact_even_when_filter_is_saturated(
    spark, monkeypatch, max_slots
):
    monkeypatch.setattr("stakelens.llm.sieve.MAX_SLOTS", max_slots)
    keys = [*range(1000), 0, None]
    df = create_df(spark, "k int", [(k,) for k in keys])
    lookup_table = snapshot(spark.range(0, 1000, 4).selectExpr("id as k", "id"))
    assert_rows_equal(
        bloom_left_join(df, lookup_table, "k"),
        [(k, k if k is None or k % 4 == 0 else None) for k in keys],
    )
    assert_rows_equal(
        bloom_anti_join(df, lookup_table, "k"),
        [(k,) for k in keys if k is None or k % 4],
    )


def test_bloom_filter_rejects_most_absent_keys_in_spark_and_numpy(spark):
    df = spark.range(20_000)
    lookup_table = snapshot(spark.range(1000))
    hashes = df.select(F.xxhash64("id")).toArrow()[0].to_numpy().view(np.uint64)
    candidate_keys = np.flatnonzero(
        build_bloom_filter(lookup_table, F.xxhash64("id")).passes(hashes)
    ).tolist()
    assert candidate_keys[:1000] == list(range(1000))
    assert len(candidate_keys) < 1400
    assert_rows_equal(
        split_by_bloom_filter(df, lookup_table, "id")[0],
        [(key,) for key in candidate_keys],
    )
