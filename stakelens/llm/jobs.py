"""Corpus processing jobs. Each applies one operator to a full table in the data directory."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.utc import DEFAULT_AS_OF
from stakelens.llm import quality, url_filter, warc
from stakelens.llm.decontamination import build_contamination_report
from stakelens.llm.language_id import fit_language_profiles, with_language
from stakelens.llm.language_model import score_texts
from stakelens.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from stakelens.llm.packing import pack_sequences
from stakelens.llm.personal_data import PII_TYPES
from stakelens.llm.sanitisation import with_sanitised
from stakelens.llm.tables import (
    END_OF_TEXT_ID,
    read_corpus_table,
    load_tokenizer_definition,
)
from stakelens.llm.toxicity import fit_toxicity_model, with_toxicity
from stakelens.session import new_scratch_path
from stakelens.sources.folders import snapshot

# Site rules as (verdict, host, path) tuples.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _is_held_out(num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` falls in the holdout fold (index 2). Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def score_toxicity(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels from training."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = with_toxicity(
        docs_df,
        fit_toxicity_model(docs_df, labels_df.filter(~_is_held_out(4))),
        "score",
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, percent),
    )


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans in each document that contain PII or terms that could reveal it.

    ``spans`` lists all spans as kind:start:end. ``base_sha256`` is the digest of that list
    restricted to PII spans, and can be used to compare runs.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("sanitised.spans", lambda span: span.kind.isin(*kinds))

    return with_sanitised(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("sanitised.spans")).alias("spans"),
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing exact or approximate matches of benchmark items, and list the matched items."""
    return build_contamination_report(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and outcome under the base and current policies."""
    rule_results_df = snapshot(
        quality.evaluate_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    ).rows
    report_df = quality.apply_quality_policy(rule_results_df).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(F.col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report_df.select(*leading_cols, *report_df.drop(*leading_cols).columns)


def ablate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by disabling each rule of each quality policy."""
    return quality.compute_rule_ablations(
        quality.evaluate_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    )


def score_code_length(
    spark: SparkSession, data_dir: str, *, depth: int = 4
) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out one seventh from training."""
    scores_df = score_texts(
        read_corpus_table(spark, data_dir, "documents"), ~_is_held_out(7), depth
    )
    return scores_df.withColumn("trains", ~F.col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write all pages to indexed WARC archives, then read them back and return each record's metadata.

    ``archive_dir`` must be a new directory, and defaults to a scratch path.
    """
    pages_df = read_corpus_table(spark, data_dir, "pages")
    records_df = warc.read_records(
        warc.write_archives(
            pages_df, archive_dir or new_scratch_path(spark, "warc"), as_of
        )
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture, holding out a quarter from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return with_language(
        docs_df, fit_language_profiles(docs_df.filter(~_is_held_out(4)))
    ).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.to_json(F.map_from_entries("language.mixture")).alias("mixture"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest site rule matching its URL, falling back to a host keyword blocklist.

    ``rule`` is the matched site rule. If none matched, ``pattern`` is the host pattern that blocked the page, if any.
    """

    def create_rules_df(rules: list[tuple]) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(zip(*rules)), names=["verdict", "host", "path"])
        )

    site_rules_df = url_filter.compile_site_rules(
        create_rules_df(SITE_RULES), priority=1
    )
    keyword_rules = [
        (url_filter.BLOCK, f"*^{word}^*", "*") for word in url_filter.BLOCKED_HOST_WORDS
    ]
    rules_df = site_rules_df.union(
        url_filter.compile_pattern_rules(create_rules_df(keyword_rules), priority=0)
    )
    matched_rule = F.col("url_rule")
    url = F.col("url").cast("string")
    return url_filter.with_url_rule(
        read_corpus_table(spark, data_dir, "pages"), rules_df
    ).select(
        "page_id",
        url_filter.url_host(url).alias("host"),
        url_filter.url_path(url).alias("path"),
        F.when(matched_rule.priority == 1, matched_rule.rule).alias("rule"),
        F.coalesce(matched_rule.verdict, F.lit(url_filter.ALLOW)).alias("verdict"),
        F.when(matched_rule.priority == 0, matched_rule.rule).alias("pattern"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    chunks_df = pack_sequences(
        docs_df, load_tokenizer_definition(tokenizer_dir), END_OF_TEXT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
