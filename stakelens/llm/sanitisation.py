"""Mask PII and the terms that could re-identify it (based on Sanchez and Batet, 2016).

Masking an address is not enough if a rare surname next to it still identifies the owner.
The protected entities are all PII values in the corpus. The disclosure score of a term ``t`` for an
entity ``c`` is their pointwise mutual information divided by the entity's information content:

    disclosure = log(p(c, t) / (p(c) * p(t))) / -log(p(c))

Probabilities are fractions of all documents, and ``p(c, t)`` counts those with the term near the entity.
A term that reaches the threshold is truncated to a short prefix (its stem) in each text where the two
co-occur. If the stem also reaches the threshold, the term is removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stakelens.llm.arrays import GOLDEN_GAMMA, unique_per_row, mix64
from stakelens.llm.personal_data import (
    PREFILTER_PATTERN,
    Span,
    normalise_entity,
    find_personal_data,
)
from stakelens.llm.sieve import build_bloom_filter, bloom_left_join
from stakelens.llm.tasks import (
    apply_text_udf,
    share,
    count_by_key,
    unique_column_name,
    to_valid_text,
)
from stakelens.llm.words import Words, get_utf8_char_widths, hash_spans
from stakelens.operators.joins import lookup_join
from stakelens.sources.folders import snapshot

GENERALISED, REMOVED = "generalised", "removed"
STEM_CHARACTERS = 3

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_TYPE = pa.struct({"spans": _SPANS_TYPE, "text": pa.string()})
_MENTIONS_TYPE = pa.list_(
    pa.struct({"entity": pa.string(), "terms": pa.list_(pa.int64())})
)


@dataclass(frozen=True)
class DisclosureConfig:
    """Criteria for flagging a term as a disclosure risk for an entity.

    The term must occur within ``window`` terms of the entity in at least ``min_texts`` distinct texts, and
    its disclosure score must reach ``threshold``. One text is enough by default, which errs on the side of
    privacy: a term that only occurs next to an address may be its owner's name.
    """

    threshold: float = 0.9
    window: int = 10
    min_texts: int = 1


def _hash_terms_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    stem_ends = words.starts
    for _ in range(STEM_CHARACTERS):
        stem_ends = np.minimum(
            stem_ends + get_utf8_char_widths(words.data[stem_ends]), words.ends
        )
    return words.hashes(), mix64(
        hash_spans(words.data, words.starts, stem_ends) + GOLDEN_GAMMA
    )


@dataclass(frozen=True)
class _PiiText:
    """A text containing PII, with the code point offsets and hashes of the terms outside its PII spans."""

    text: str
    spans: list[Span]
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    stems: np.ndarray

    def mentions(self, window: int) -> list[dict]:
        """Return each distinct entity with the distinct term and stem hashes in its context window."""
        terms_by_entity = {}
        for span in self.spans:
            pos = np.searchsorted(self.starts, span.start)
            context = slice(max(pos - window, 0), pos + window)
            context_terms = terms_by_entity.setdefault(
                normalise_entity(self.text, span), set()
            )
            context_terms.update(
                self.terms[context].tolist(), self.stems[context].tolist()
            )
        return [
            {"entity": entity, "terms": sorted(terms)}
            for entity, terms in terms_by_entity.items()
        ]

    def sanitised(self, risky: list[int]) -> dict:
        """Return the sorted spans and the masked text. Overlapping spans use the first span's mask."""
        has_safe_stem = (self.ends - self.starts > STEM_CHARACTERS) & ~np.isin(
            self.stems, risky
        )
        risky_spans = [
            Span(
                GENERALISED if has_safe_stem[i] else REMOVED,
                int(self.starts[i]),
                int(self.ends[i]),
            )
            for i in np.flatnonzero(np.isin(self.terms, risky))
        ]
        spans = sorted(self.spans + risky_spans, key=lambda span: span.start)
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                mask = (
                    f"{self.text[start : start + STEM_CHARACTERS]}*"
                    if kind == GENERALISED
                    else f"[{kind.upper()}]"
                )
                parts += [self.text[cursor:start], mask]
            cursor = max(cursor, end)
        return {"spans": spans, "text": "".join(parts) + self.text[cursor:]}


def _iter_pii_texts(texts: pa.Array) -> Iterator[tuple[int, _PiiText]]:
    """Yield the row index and ``_PiiText`` for each text that contains PII."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    candidates = texts.take(row_indices)
    words = Words.terms(candidates)
    hashes = (column.view(np.int64) for column in _hash_terms_and_stems(words))
    columns = np.stack([*words.character_spans(), *hashes])
    for i, (row, text) in enumerate(
        zip(row_indices.to_pylist(), candidates.to_pylist())
    ):
        if spans := find_personal_data(text):
            doc_terms = columns[:, words.offsets[i] : words.offsets[i + 1]]
            non_pii_mask = np.ones(doc_terms.shape[1], bool)
            for span in spans:
                non_pii_mask[
                    np.searchsorted(
                        doc_terms[1], span.start, side="right"
                    ) : np.searchsorted(doc_terms[0], span.end)
                ] = False
            yield row, _PiiText(
                text, spans, *np.ascontiguousarray(doc_terms[:, non_pii_mask])
            )


def _extract_mentions(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct text and ``entity``, with ``text_key``, ``copies`` and the context ``terms``."""

    def find_mentions(batch: pa.Array) -> pa.Array:
        mentions_by_row = {
            row: pii_text.mentions(window) for row, pii_text in _iter_pii_texts(batch)
        }
        return pa.array(
            [mentions_by_row.get(row) for row in range(len(batch))], _MENTIONS_TYPE
        )

    mentions = apply_text_udf(
        find_mentions, from_arrow_type(_MENTIONS_TYPE), F.col("text")
    )
    return (
        texts.select(F.xxhash64("text").alias("text_key"), mentions.alias("mentions"))
        .select("text_key", F.inline("mentions"))
        .groupBy("text_key", F.xxhash64("entity").alias("entity"), "terms")
        .agg(F.count("*").alias("copies"))
    )


def _compute_disclosure_scores(
    texts: DataFrame, mentions: DataFrame, min_texts: int
) -> DataFrame:
    """Compute ``disclosure`` for each ``entity`` and ``term`` or stem co-occurring in at least ``min_texts`` texts."""
    pair_counts = snapshot(
        mentions.select("entity", "copies", F.explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .where(F.col("texts") >= min_texts)
    )
    bloom_filter = share(
        texts.sparkSession, build_bloom_filter(pair_counts, F.col("term"))
    )

    def count_documents(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = Words.terms(batch["text"])
        for hashes in _hash_terms_and_stems(words):
            keys, counts = np.unique(
                unique_per_row(hashes, words.offsets)[0], return_counts=True
            )
            may_match = bloom_filter.value.passes(keys)
            yield keys[may_match].view(np.int64), counts[may_match]

    term_counts = count_by_key(texts, count_documents).toDF("term", "with_term")
    entity_counts = mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    information = F.log(texts.count() / F.col("with_entity"))
    # An entity that appears in every document has zero information content, so its score is null.
    disclosure = F.try_divide(
        information + F.log(F.col("with_both") / F.col("with_term")), information
    )
    joined_counts = lookup_join(
        lookup_join(pair_counts.rows, entity_counts, "entity", "inner"),
        term_counts,
        "term",
        "inner",
    )
    return joined_counts.select("entity", "term", disclosure.alias("disclosure"))


def _find_risky_terms(texts: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Collect, per ``text_key``, the term and stem hashes that reach the threshold for any of the text's entities."""
    mentions = snapshot(_extract_mentions(texts, config.window)).rows
    risky_pairs = _compute_disclosure_scores(texts, mentions, config.min_texts).where(
        F.col("disclosure") >= config.threshold
    )
    context_terms = mentions.select(
        "text_key", "entity", F.explode("terms").alias("term")
    )
    return (
        context_terms.join(risky_pairs, ["entity", "term"], "left_semi")
        .groupBy("text_key")
        .agg(F.collect_set("term"))
    )


def _sanitise(texts: pa.Array, risky: pa.Array) -> pa.Array:
    """Sanitise a batch of texts. Unchanged texts are returned as null to avoid sending them back to the JVM."""
    results_by_row = {
        row: pii_text.sanitised(risky[row].as_py() or [])
        for row, pii_text in _iter_pii_texts(texts)
    }
    return pa.array(
        [results_by_row.get(row, {"spans": []}) for row in range(len(texts))],
        _RESULT_TYPE,
    )


def with_sanitised(
    docs: DataFrame,
    config: DisclosureConfig = DisclosureConfig(),
    output: str = "sanitised",
) -> DataFrame:
    """Add or replace the ``output`` column with a struct of the masked ``spans`` and the sanitised ``text``.

    Each span has a ``kind`` and ``start`` and ``end`` code point offsets into the original text. Texts
    without PII, including null texts, have no spans and are unchanged. Duplicate rows get the same
    result. Entities and terms are written to the scratch folder only as hashes.
    """
    key_col = unique_column_name(docs, f"{output}_key")
    terms_col = unique_column_name(docs, f"{output}_terms")
    risky_terms = snapshot(
        _find_risky_terms(docs.select(to_valid_text().alias("text")), config).toDF(
            key_col, terms_col
        )
    )
    joined = bloom_left_join(
        docs.withColumn(key_col, F.xxhash64(to_valid_text())), risky_terms, key_col
    )
    sanitised = joined.withColumn(
        key_col,
        apply_text_udf(
            _sanitise, from_arrow_type(_RESULT_TYPE), to_valid_text(), F.col(terms_col)
        ),
    )
    result = F.col(key_col).withField(
        "text", F.coalesce(F.col(key_col)["text"], "text")
    )
    return sanitised.withColumn(output, result).drop(key_col, terms_col)
