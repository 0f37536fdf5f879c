"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is materialised in the shared scratch
directory, so losing an executor recomputes only that executor's partitions of a single stage.

All stages except the last preserve every input column, regardless of its name. Documents with null
or empty text are dropped by the first stage and pass through the others unchanged. Duplicate rows
are deduplicated by the second stage and treated identically by the others. Null ids pass through,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.decontamination import remove_contaminated_docs
from stakelens.llm.language_id import (
    LETTER_PATTERN,
    UNDETERMINED,
    fit_language_profiles,
    with_language,
)
from stakelens.llm.near_duplicates import remove_near_duplicates
from stakelens.llm.packing import pack_sequences
from stakelens.llm.sanitisation import with_sanitised
from stakelens.llm.tables import (
    END_OF_TEXT_ID,
    read_corpus_table,
    load_tokenizer_definition,
)
from stakelens.llm.tasks import unique_column_name
from stakelens.sources.folders import snapshot

# Bilingual text always meets this threshold; text with no dominant language does not.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match a language in the ``lang`` column.

    If no document has a ``lang``, no profiles can be fitted, so every document containing a letter is kept.
    """
    profiles = fit_language_profiles(docs)
    language_col = unique_column_name(docs, "language")
    if profiles.is_empty:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN))
    identified = with_language(docs, profiles, output=language_col)
    is_confident = (F.col(language_col).lang != UNDETERMINED) & (
        F.col(language_col).score >= MIN_LANGUAGE_SCORE
    )
    return identified.filter(is_confident).drop(language_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (80% similarity on five-word shingles)."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return remove_contaminated_docs(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and update ``n_chars`` where the text changes."""
    sanitised_col = unique_column_name(docs, "sanitised")
    masked_text = F.col(sanitised_col).text
    is_modified = F.size(F.col(sanitised_col).spans) > 0
    n_chars = F.when(is_modified, F.length(masked_text)).otherwise(F.col("n_chars"))
    return (
        with_sanitised(docs, output=sanitised_col)
        .withColumns({"text": masked_text, "n_chars": n_chars})
        .drop(sanitised_col)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk with its token ids and their CRC32."""
    return pack_sequences(docs, load_tokenizer_definition(), END_OF_TEXT_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir)).rows
    return docs
