"""Tests for sequence packing: token ID parity, lossless packing without padding, and grouping of related texts."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stakelens.llm.bm25 import ShardIndex, compute_corpus_statistics
from stakelens.llm.jobs import pack_documents
from stakelens.llm.packing import pack_sequences
from stakelens.llm.tables import load_tokenizer_definition
from stakelens.llm.tasks import partition_by_topic
from stakelens.llm.tokenization import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, assert_tables_equal, get_sample_dir

TOKENIZER_DEFINITION = load_tokenizer_definition()
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = Encoder(TOKENIZER_DEFINITION)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\u00a0\u2003\u3000.,!'7é名🙂—",
    " ",
    "the",
    "'s",
    "ll",
    "<|endoftext|>",
]


def plain_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts))
    return [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ]


def assert_valid_packing(chunks: list, texts_by_id: dict, window: int) -> None:
    """Assert that each document's chunks reconstruct its token IDs and each sequence is contiguous and needs no padding."""
    chunks_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for chunk in chunks:
        chunks_by_doc[chunk.doc_id].append(chunk)
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert chunks_by_doc.keys() == texts_by_id.keys()
    for doc_id, segments in chunks_by_doc.items():
        token_ids = np.array([*plain_ids(texts_by_id[doc_id]), 1], "<u4")
        position = 0
        for chunk in sorted(segments, key=lambda chunk: chunk.start):
            assert (chunk.start, chunk.doc_tokens) == (position, len(token_ids))
            position += chunk.length
            assert chunk.ids_crc32 == zlib.crc32(token_ids[chunk.start : position])
        assert position == len(token_ids)
    for segments in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(segments))
        assert min(lengths) > 0 and list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        assert sum(lengths) == window or (
            sum(lengths) < window and sum(lengths).bit_count() == 1
        )


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.by_words
    assert encode_texts(ENCODER, texts) == list(map(plain_ids, texts))


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr("stakelens.llm.tokenization.CACHE_BYTES", 100)
    for text in (
        generate_text(1, 2000),
        generate_text(2, 2000),
        generate_text(1, 2000),
    ):
        assert encode_texts(ENCODER, [text]) == [plain_ids(text)]
    assert len(ENCODER.seen) <= 2


def test_other_tokenizers_fall_back_to_full_text_encoding():
    definition = load_tokenizer_definition(name="word_bpe_49k.json")
    texts = ["Two  words, É.", "", generate_text(1)]
    assert encode_texts(Encoder(definition), texts) == [
        plain_ids(text, Tokenizer.from_str(definition)) for text in texts
    ]


def test_shard_scores_match_bm25_with_corpus_statistics(spark):
    texts = [
        "red red fox",
        "red hen and fox",
        "blue hen",
        "",
        "red barn with a red red door",
        "hen hen",
        "fox",
    ]
    term_counts = [Counter(text.split()) for text in texts]
    mean_length = sum(counts.total() for counts in term_counts) / len(term_counts)

    def compute_bm25_weight(term: str, counts: Counter) -> float:
        doc_freq = sum(term in doc_counts for doc_counts in term_counts)
        saturated_tf = (
            2.2
            * counts[term]
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / mean_length))
        )
        return (
            math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
            * saturated_tf
        )

    index = ShardIndex(
        pa.array(texts[:5]),
        compute_corpus_statistics(create_documents_df(spark, texts)),
    )
    for query_idx in range(5):
        expected = [
            sum(compute_bm25_weight(term, counts) for term in term_counts[query_idx])
            for counts in term_counts[:5]
        ]
        assert np.delete(index.scores(query_idx, 32), query_idx) == pytest.approx(
            np.delete(expected, query_idx)
        )


def test_sample_is_packed_losslessly_with_high_utilization(spark):
    chunks = pack_documents(spark, get_sample_dir("sf0.01")).collect()
    assert_valid_packing(
        chunks,
        {row["doc_id"]: row["text"] for row in read_sample_rows("documents")},
        2048,
    )
    assert sum(chunk.length for chunk in chunks) > 0.98 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_sharded_packing_of_edge_cases_is_independent_of_partitioning(spark):
    texts = EDGE_CASE_TEXTS + [generate_text(i, i) for i in range(80)]

    def repartition_and_pack(num_partitions: int):
        return pack_sequences(
            create_documents_df(spark, texts).repartition(num_partitions),
            TOKENIZER_DEFINITION,
            1,
            300,
            shard_bytes=50_000,
        )

    assert_valid_packing(
        repartition_and_pack(1).withColumn("ids_crc32", F.crc32("ids")).collect(),
        dict(enumerate(texts)),
        300,
    )
    assert_tables_equal(repartition_and_pack(1), repartition_and_pack(6))


def test_texts_with_same_topic_share_a_sequence(spark):
    topics = ["apple pear plum", "ship sail port", "note song tune"]
    texts = [f"the {topics[i % 3]}" for i in range(12)]
    packed_df = pack_sequences(
        create_documents_df(spark, texts),
        TOKENIZER_DEFINITION,
        1,
        window=4 * (len(plain_ids(texts[0])) + 1),
    )
    assert_rows_equal(
        packed_df["doc_id", "sequence_id"], [(i, i % 3) for i in range(12)]
    )


def test_texts_from_same_source_are_colocated_with_many_shards(spark):
    docs_df = create_documents_df(
        spark,
        [
            (
                i,
                f"{generate_text(i % 40, 6)} {generate_text(i + 99, 2)}",
                None,
                str(i % 40),
            )
            for i in range(800)
        ],
    )

    def compute_avg_sources_per_sequence(**options) -> float:
        packed_df = pack_sequences(
            docs_df, TOKENIZER_DEFINITION, 1, window=128, shard_bytes=5_000, **options
        )
        source_counts_df = packed_df.groupBy("sequence_id").agg(
            F.count_distinct(F.col("doc_id") % 40).alias("sources")
        )
        return source_counts_df.agg(F.avg("sources")).first()[0]

    assert (
        compute_avg_sources_per_sequence()
        < 1.5
        < 2
        < compute_avg_sources_per_sequence(shard_by=())
    )


def test_skewed_topics_are_partitioned_into_balanced_blocks(spark):
    df = spark.range(30_000).selectExpr(
        "id", "repeat('x', 36) as text", "if(id % 3 = 0, null, id % 5000) as topic"
    )
    block_stats_df = (
        partition_by_topic(df, 100_000)
        .groupBy("block")
        .agg(F.sum("copies"), F.expr("count_if(id % 3 = 0)"))
    )
    _, sizes, large_topic_counts = zip(*block_stats_df.collect())
    assert len(sizes) == 30 and sum(sizes) == 30_000 and max(sizes) < 1_150
    assert np.count_nonzero(large_topic_counts) == 10


def test_handles_duplicates_null_ids_column_name_collisions_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(None, "a b c")] * 40).withColumns(
        {name: F.lit(1) for name in ("block", "copies", "ids")}
    )
    packed_df = pack_sequences(
        docs_df, TOKENIZER_DEFINITION, 1, window=8, shard_bytes=20
    )
    assert_rows_equal(packed_df["doc_id", "start", "length"], [(None, 0, 4)] * 40)
    assert packed_df["sequence_id", "offset"].distinct().count() == 40
    assert pack_sequences(
        create_documents_df(spark, []), TOKENIZER_DEFINITION, 1
    ).isEmpty()
