"""Word shingling and one-permutation MinHash with optimal densification (Shrivastava, 2017)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stakelens.llm.arrays import (
    GOLDEN_GAMMA,
    unique_per_row,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from stakelens.llm.words import Words

_EMPTY = np.iinfo(np.uint64).max


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, along with per-text offsets.

    A text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.between_spaces(texts)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that a short text's shingle does not run into the next text.
    padded_offsets = lengths_to_offsets(lengths + shingle_size)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
    hashes = padded_hashes
    for shift in range(1, shingle_size):
        hashes = mix64(hashes[:-1] * GOLDEN_GAMMA + padded_hashes[shift:])
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles, _, offsets = unique_per_row(
        hashes[concat_ranges(padded_offsets[:-1], counts)], lengths_to_offsets(counts)
    )
    return shingles, offsets


def _hash_to_bin(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return (((hashes >> 32) * num_bins) >> 32).view(np.int64)


@dataclass(frozen=True)
class Banding:
    """LSH banding for signatures of ``bands`` times ``rows`` bins. Sets that match on a full band share a bucket."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float, max_bins: int = 256
    ) -> "Banding":
        """Return the most selective banding with a false negative rate of at most ``max_miss_rate`` at ``similarity``."""
        for rows in range(32, 0, -1):
            bands = (
                1
                if similarity >= 1
                else math.ceil(
                    math.log(max_miss_rate) / math.log1p(-(similarity**rows))
                )
            )
            if bands * rows <= max_bins:
                break
        return cls(bands, rows)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature: the minimum hash in each bin.

        An empty bin is densified by copying the first non-empty bin in its random probe sequence. Each
        bin has its own sequence, which is the same for all sets. The bins of an empty set stay empty.
        """
        num_bins = self.bands * self.rows
        flat_indices = owners(offsets) * num_bins + _hash_to_bin(shingles, num_bins)
        min_hashes = np.full((len(offsets) - 1) * num_bins, _EMPTY)
        np.minimum.at(min_hashes, flat_indices, shingles)

        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(
            (min_hashes == _EMPTY) & np.repeat(np.diff(offsets) > 0, num_bins)
        )
        bin_indices = empty_indices % num_bins
        probes = np.arange(num_bins, dtype=np.uint64)
        while len(empty_indices):
            probes = mix64(probes + GOLDEN_GAMMA)
            densified[empty_indices] = probed_hashes = min_hashes[
                empty_indices
                + (_hash_to_bin(probes, num_bins) - np.arange(num_bins))[bin_indices]
            ]
            still_empty = np.flatnonzero(probed_hashes == _EMPTY)
            empty_indices = empty_indices[still_empty]
            bin_indices = bin_indices[still_empty]
        return densified.reshape(-1, num_bins)

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's LSH bucket per band, as a signed hash that incorporates the band index."""
        signatures = self.signatures(shingles, offsets)
        salted_hashes = mix64(
            signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
        )
        return (
            salted_hashes.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)
        )
