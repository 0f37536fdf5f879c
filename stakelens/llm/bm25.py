"""A BM25 inverted index over one shard of a corpus, scored with corpus-wide statistics."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stakelens.llm.arrays import lengths_to_offsets, owners, top_bits
from stakelens.llm.tasks import count_by_key, to_valid_text
from stakelens.llm.words import Bags

# BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75

# Document frequencies are bucketed by this many bits of a term's hash. Collisions inflate the
# frequencies, but this only flattens the weights of terms too rare to recur in a shard.
FREQUENCY_BITS = 18

# Keys for the total document and term counts, stored after the frequency buckets.
_DOCUMENTS = 1 << FREQUENCY_BITS
_TERMS = (1 << FREQUENCY_BITS) + 1


@dataclass(frozen=True)
class CorpusStatistics:
    """The inverse document frequency per term bucket and the mean document length in terms."""

    idf: np.ndarray
    mean_length: float


def compute_corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Compute the IDF and mean document length from the ``text`` column."""

    def count_terms(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bags = Bags.of(batch["text"])
        yield top_bits(bags.hashes, FREQUENCY_BITS), np.bincount(bags.terms)
        yield np.array([_DOCUMENTS, _TERMS]), np.array([len(batch), bags.lengths.sum()])

    count_table = count_by_key(
        docs.select(to_valid_text().alias("text")), count_terms
    ).toArrow()
    counts = np.bincount(
        count_table["key"].to_numpy(), count_table["count"].to_numpy(), _TERMS + 1
    )
    num_docs = max(counts[_DOCUMENTS], 1)
    num_terms = max(counts[_TERMS], 1)
    doc_freqs = np.minimum(counts[:_DOCUMENTS], num_docs)
    return CorpusStatistics(
        np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)), num_terms / num_docs
    )


class ShardIndex:
    """BM25 term weights for a shard, stored as a forward index by document and posting lists by term."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics) -> None:
        bags = Bags.of(texts)
        # Skip terms that occur in only one document of the shard, since they cannot match another.
        shared_indices = np.flatnonzero(np.bincount(bags.terms)[bags.terms] > 1)
        self.terms = bags.terms[shared_indices]
        term_freqs = bags.counts[shared_indices]
        self.offsets = np.searchsorted(shared_indices, bags.offsets)
        rows = owners(self.offsets)
        length_norm = K1 * (1 - B + B * bags.lengths / statistics.mean_length)
        idf = statistics.idf[top_bits(bags.hashes, FREQUENCY_BITS)]
        self.weights = (
            idf[self.terms] * (K1 + 1) * term_freqs / (term_freqs + length_norm[rows])
        )

        term_order = (
            np.sort((self.terms.astype(np.int64) << 32) | np.arange(len(rows)))
            & 0xFFFFFFFF
        )
        self.posting_rows, self.posting_weights = (
            rows[term_order],
            self.weights[term_order],
        )
        self.posting_counts = np.bincount(self.terms)
        self.posting_ends = lengths_to_offsets(self.posting_counts)[1:]

    def scores(self, query_row: int, num_query_terms: int) -> np.ndarray:
        """Score every document against the highest-weighted terms of the document at ``query_row``."""
        row_slice = slice(self.offsets[query_row], self.offsets[query_row + 1])
        terms = self.terms[row_slice]
        weights = self.weights[row_slice]
        if len(terms) > num_query_terms:
            terms = terms[
                weights >= np.partition(weights, -num_query_terms)[-num_query_terms]
            ]
        counts = self.posting_counts[terms]
        postings = (self.posting_ends[terms] - counts.cumsum()).repeat(counts)
        postings += np.arange(len(postings))
        scores = np.bincount(
            self.posting_rows[postings],
            self.posting_weights[postings],
            len(self.offsets) - 1,
        )
        return scores.astype(float, copy=False)
