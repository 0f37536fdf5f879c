"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions, with a separate tree for every prefix of already
encoded bits. Each node represents a context of preceding bytes and has a Krichevsky-Trofimov (KT)
estimate based on its counts. Its weighted probability is the mean of that estimate and the product
of its children's weighted probabilities, which averages over all prunings of the tree. The counts
are frozen after training.

A *gram* is an integer packing ``depth + 1`` bytes: the target byte in the most significant position,
followed by its context from most to least recent. A node key replaces the target byte with a leading
1 and the bits encoded so far, so shifting the key right by one byte gives its parent.

The subtrees rooted at the two most recent context bytes are independent, so tasks process them in
parallel. The top levels above them (``Crown``) have at most 255 * 257 nodes, regardless of corpus size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stakelens.llm.arrays import (
    get_bytes_and_offsets,
    load_uint64_windows,
    owners,
    row_sums,
    find_run_offsets,
)

SUBTREE_BYTES = 2
MAX_DEPTH = 6

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
BOUNDARY = 0xFF


def extract_byte_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one gram per byte and end-of-text marker, along with per-text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    boundary = np.full(depth, BOUNDARY, np.uint8)
    split_texts = np.split(data, offsets[1:-1])
    windows = load_uint64_windows(
        np.concatenate(
            [*(part for text in split_texts for part in (boundary, text)), boundary]
        )
    )
    starts = offsets[:-1] + depth * np.arange(len(lengths))
    grams = np.concatenate(
        [windows[start : start + length + 1] for start, length in zip(starts, lengths)]
    )
    return grams.view(np.int64) & ((1 << 8 * (depth + 1)) - 1), offsets + np.arange(
        len(offsets)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[
        inverse
    ].reshape(values.shape)


@dataclass(frozen=True)
class Level:
    """The sorted ``nodes`` at one tree depth, with one row of ``counts`` per bit value.

    ``log_children`` is the log of the product of the children's weighted probabilities, or None for leaves.
    """

    nodes: np.ndarray
    counts: np.ndarray
    log_children: np.ndarray | None = None

    def estimates(self) -> np.ndarray:
        """Return each node's Krichevsky-Trofimov probability estimate for each bit value."""
        return (self.counts + 0.5) / (self.counts.sum(axis=0) + 1)

    def weigh(self) -> tuple[np.ndarray, "Level", np.ndarray]:
        """Return the posterior weight of each node's KT estimate, the parent level, and each node's parent index."""
        zeros, ones = self.counts
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if self.log_children is None:
            log_weighted = log_kt
            weights = np.ones(len(self.nodes))
        else:
            log_sum = np.logaddexp(log_kt, self.log_children)
            log_weighted = log_sum - math.log(2)
            weights = np.exp(log_kt - log_sum)
        sibling_offsets = find_run_offsets(self.nodes >> 8)
        parent_level = Level(
            self.nodes[sibling_offsets[:-1]] >> 8,
            row_sums(self.counts, sibling_offsets),
            row_sums(log_weighted, sibling_offsets),
        )
        return weights, parent_level, owners(sibling_offsets)


def _get_binary_decisions(
    grams: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf keys and bit values for the eight binary decisions of each gram."""
    target_bytes = (grams >> 8 * depth)[:, None]
    contexts = (grams & ((1 << 8 * depth) - 1))[:, None]
    remaining_bits = np.arange(8, 0, -1)
    return (
        (((target_bytes | 256) >> remaining_bits) << 8 * depth) | contexts
    ).ravel(), ((target_bytes >> (remaining_bits - 1)) & 1).ravel()


def compute_subtree_mixtures(
    grams: np.ndarray, counts: np.ndarray, depth: int
) -> tuple[np.ndarray, Level]:
    """Mix the estimates within complete subtrees, given all their grams and training counts.

    Return the subtree-level probability of each decision and the subtrees' contribution to the top levels.
    """
    leaves, bits = _get_binary_decisions(grams, depth)
    nodes, node_indices = np.unique(leaves, return_inverse=True)
    level = Level(
        nodes,
        np.bincount(
            bits * len(nodes) + node_indices, np.repeat(counts, 8), 2 * len(nodes)
        ).reshape(2, -1),
    )
    mixture = np.zeros(len(bits))
    for _ in range(SUBTREE_BYTES, depth + 1):
        weights, parent_level, parent_indices = level.weigh()
        mixture += weights[node_indices] * (
            level.estimates()[bits, node_indices] - mixture
        )
        level = parent_level
        node_indices = parent_indices[node_indices]
    return mixture, level


@dataclass(frozen=True)
class Crown:
    """The top two tree levels, which map a subtree probability ``p`` to ``base + scale * p`` per depth-one node."""

    base: np.ndarray
    scale: np.ndarray

    @classmethod
    def above(cls, level: Level) -> "Crown":
        """Build the top levels by weighting the depth-one nodes, aggregated over all subtrees, and their roots."""
        weights, roots, parent_indices = level.weigh()
        root_weights = roots.weigh()[0][parent_indices]
        base = np.zeros((2, 1 << 16))
        scale = np.zeros(1 << 16)
        weighted_estimates = weights * level.estimates()
        base[:, level.nodes] = (
            root_weights * roots.estimates()[:, parent_indices]
            + (1 - root_weights) * weighted_estimates
        )
        scale[level.nodes] = (1 - root_weights) * (1 - weights)
        return cls(base, scale)

    def log10_probabilities(
        self, grams: np.ndarray, counts: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each target byte's log10 probability given its context. ``grams`` must cover complete subtrees."""
        leaves, bits = _get_binary_decisions(grams, depth)
        nodes = leaves >> 8 * (depth - 1)
        mixture = (
            self.base[bits, nodes]
            + self.scale[nodes] * compute_subtree_mixtures(grams, counts, depth)[0]
        )
        return np.log10(mixture).reshape(-1, 8).sum(axis=1)
