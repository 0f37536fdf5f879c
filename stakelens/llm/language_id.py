"""Language identification for texts that may mix languages (based on Lui, Lau and Baldwin, 2014).

Each text is modelled as a mixture of languages, with every term drawn from one of them. A term's
likelihood in a language is computed from its character n-grams. Expectation-maximisation (EM) estimates
the mixture weights, and a language is added to a text only if the likelihood gain exceeds a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    top_bits,
)
from stakelens.llm.tasks import (
    SLICE_BYTES,
    apply_text_udf,
    share,
    compute_slice_bounds,
    count_by_key,
    to_valid_text,
)
from stakelens.llm.words import Bags

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Together, these limit the model size to 128 MB.
NGRAM_BITS = 17
MAX_LANGUAGES = 256

LONGEST_NGRAM = 3
EM_STEPS = 15

# Weight used to interpolate each language's n-gram distribution with the average over all languages.
SMOOTHING = 0.01

# Floor on a term's likelihood ratio to the best language, since names and loanwords occur in every language.
MIN_TERM_RATIO = 1e-4

RESULT_TYPE = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"


def _extract_ngrams(bags: Bags) -> tuple[np.ndarray, np.ndarray]:
    """Return the term index and hash bucket of every character n-gram."""
    term_indices, hashes = map(
        np.concatenate, zip(*bags.character_ngrams(1, LONGEST_NGRAM))
    )
    return term_indices, top_bits(hashes, NGRAM_BITS)


@dataclass(frozen=True)
class Evidence:
    """Counts and likelihoods of the distinct terms in a batch of texts, with one row of likelihoods per language."""

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def of_texts(self, text_indices: np.ndarray) -> "Evidence":
        """Return the evidence for the texts at the given indices."""
        sizes = np.diff(self.offsets)[text_indices]
        entries = concat_ranges(self.offsets[text_indices], sizes)
        return Evidence(
            self.likelihoods.take(entries, axis=1),
            self.counts[entries],
            lengths_to_offsets(sizes),
        )

    def fit_shares(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the languages in ``language_mask`` and return each text's mixture weights and log likelihood."""
        weights, sizes = language_mask / language_mask.sum(axis=0), np.diff(
            self.offsets
        )
        lengths = np.maximum(row_sums(self.counts, self.offsets), 1)

        def compute_term_likelihoods() -> np.ndarray:
            return np.einsum(
                "le,le->e", self.likelihoods, np.repeat(weights, sizes, axis=1)
            )

        for _ in range(EM_STEPS):
            weights = (
                weights
                * row_sums(
                    self.likelihoods * (self.counts / compute_term_likelihoods()),
                    self.offsets,
                )
                / lengths
            )
        return weights, row_sums(
            self.counts * np.log(compute_term_likelihoods()), self.offsets
        )

    def select_languages(self, penalties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's best mixture weights by penalised likelihood, and the posterior mass of its languages.

        Languages are added in descending order of their weight in a fit over all languages. That fit also
        gives an upper bound on the likelihood of any subset, so most texts need no further fitting.
        """
        monolingual_scores = row_sums(
            np.log(self.likelihoods) * self.counts, self.offsets
        )
        best_scores = monolingual_scores.max(axis=0)
        weights = np.eye(len(monolingual_scores))[:, monolingual_scores.argmax(axis=0)]
        odds = np.exp(monolingual_scores - best_scores)
        full_weights, upper_bound = self.fit_shares(np.ones_like(weights))
        ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
        for num_extra in range(1, len(monolingual_scores)):
            text_indices = np.flatnonzero(
                upper_bound - num_extra * penalties > best_scores
            )
            if not len(text_indices):
                break
            candidate_weights, log_likelihood = self.of_texts(text_indices).fit_shares(
                ranks[:, text_indices] <= num_extra
            )
            penalised = log_likelihood - num_extra * penalties[text_indices]
            improved = penalised > best_scores[text_indices]
            best_scores[text_indices[improved]], weights[:, text_indices[improved]] = (
                penalised[improved],
                candidate_weights[:, improved],
            )
        return weights, (odds * (weights > 0)).sum(axis=0) / odds.sum(axis=0)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log probabilities of the n-gram hash buckets, with the most frequent language first."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @property
    def is_empty(self) -> bool:
        """Whether no language was learned."""
        return self.languages == (UNDETERMINED,)

    def _evidence(self, bags: Bags) -> Evidence:
        term_indices, buckets = _extract_ngrams(bags)
        log_likelihoods = np.array(
            [
                np.bincount(term_indices, row[buckets], len(bags.hashes))
                for row in self.log_probabilities
            ]
        )
        # N-grams of every size cover the same characters, so average the log likelihoods across sizes.
        likelihoods = np.maximum(
            np.exp((log_likelihoods - log_likelihoods.max(axis=0)) / LONGEST_NGRAM),
            MIN_TERM_RATIO,
        )
        return Evidence(likelihoods.take(bags.terms, axis=1), bags.counts, bags.offsets)

    def _identify_slice(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        bags = Bags.of(texts)
        labels = pa.array(self.languages)
        weights, confidence = self._evidence(bags).select_languages(
            penalty * np.log1p(bags.lengths)
        )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_determined = has_letter & (not self.is_empty)
        order = np.argsort(-weights.T, axis=1, kind="stable")
        sorted_weights = (
            np.take_along_axis(weights.T, order, axis=1) * is_determined[:, None]
        )
        is_present = sorted_weights > 0
        mixture = to_struct_array(
            lang=labels.take(order[is_present]),
            share=sorted_weights[is_present].round(6),
        )
        return to_struct_array(
            lang=pc.if_else(is_determined, labels.take(order[:, 0]), UNDETERMINED),
            score=np.minimum(sorted_weights[:, 0] * confidence, 1),
            mixture=to_list_array(mixture, lengths_to_offsets(is_present.sum(axis=1))),
        )

    def identify(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        """Identify the languages of each text and return one ``RESULT_TYPE`` struct per text."""
        # Memory usage scales with text size times the number of languages.
        slices = compute_slice_bounds(texts, 4 * SLICE_BYTES // len(self.languages))
        return pa.concat_arrays(
            [self._identify_slice(texts[bounds], penalty) for bounds in slices]
        )


def fit_language_profiles(docs_df: DataFrame) -> LanguageProfiles:
    """Fit n-gram profiles on the full ``text`` of every row with a non-null ``lang``.

    Duplicate rows are counted each time. With no labelled rows, the profiles mark every text as undetermined.
    Raise ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES`` distinct values.
    """
    labelled_df = docs_df.select(
        F.col("lang").cast("string"), to_valid_text().alias("text")
    ).filter("lang is not null")
    language_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    languages = tuple(row.lang for row in language_counts) or (UNDETERMINED,)

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for language in batch["lang"].unique():
            bags = Bags.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            term_indices, buckets = _extract_ngrams(bags)
            bucket_counts = np.bincount(
                buckets, np.bincount(bags.terms, bags.counts)[term_indices]
            ).astype(np.int64)
            nonzero_buckets = np.flatnonzero(bucket_counts)
            yield (
                languages.index(language.as_py()) << NGRAM_BITS
            ) + nonzero_buckets, bucket_counts[nonzero_buckets]

    ngram_counts = count_by_key(labelled_df, count_ngrams).toArrow()
    frequencies = np.zeros((len(languages), 1 << NGRAM_BITS), np.float32)
    frequencies.flat[ngram_counts["key"].to_numpy()] = ngram_counts["count"].to_numpy()
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    return LanguageProfiles(
        languages,
        np.log(
            (1 - SMOOTHING) * frequencies + SMOOTHING * frequencies.mean(axis=0) + 1e-12
        ),
    )


def with_language(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    penalty: float = 3.0,
    output: str = "language",
) -> DataFrame:
    """Add or replace the ``output`` column with the languages detected in each row's full ``text``.

    The struct contains the primary ``lang``, the ``mixture`` sorted by descending share, and a ``score``:
    the primary language's share times the confidence in the selected set of languages.
    Each additional language is penalised by ``penalty`` times the log of the text's term count. Ties go to
    the language with more training texts. Null texts and texts without letters are labelled ``und``, with
    score 0 and an empty mixture.
    """
    broadcast_profiles = share(docs_df.sparkSession, profiles)
    prediction = apply_text_udf(
        lambda texts: broadcast_profiles.value.identify(texts, penalty),
        RESULT_TYPE,
        to_valid_text(),
    )
    return docs_df.withColumn(output, prediction)
