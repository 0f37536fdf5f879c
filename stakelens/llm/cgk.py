"""Approximate substring search for passages within a small edit distance of given items.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string. Each
step emits the current byte and advances if a shared random bit for that step and byte is set.
Walks over similar strings resynchronise after each edit, which maps edit distance to Hamming
distance. Sampling positions then gives a locality-sensitive hash (Zhang and Zhang, 2017).

The random bits repeat every ``PERIOD`` steps, so a text is embedded once rather than per window.
A window's embedding is the slice of that walk starting at its first word, and items are indexed
for every possible starting phase. Window sizes are powers of two, and each item uses the largest
that does not exceed its length. Each window yields ``SAMPLES`` samples, one per segment, and every
pair of samples keys one hash table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from stakelens.llm.arrays import lengths_to_offsets, concat_ranges
from stakelens.llm.words import SPACE

PERIOD = 16
SAMPLES = 6
POSITIONS_PER_SAMPLE = 5
SMALLEST_WINDOW, LARGEST_WINDOW = 16, 1024

# Each item is also embedded from later words across its first two thirds, in case its prefix was edited.
ENTRIES_PER_ITEM = 6

# Text is embedded in parallel lanes of this many bytes. Each lane continues until its last window ends.
LANE_BYTES = 1024

_SAMPLE_PAIRS = tuple(combinations(range(SAMPLES), 2))


def edit_distance_lower_bound(pattern: str, text: str) -> int:
    """Compute a cheap lower bound on :func:`substring_distance`.

    Greedily splits the pattern into segments absent from the text, each of which needs at least one edit.
    """
    min_edits, start = 0, 0
    for stop in range(1, len(pattern) + 1):
        if pattern[start:stop] not in text:
            min_edits, start = min_edits + 1, stop
    return min_edits


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text`` (Myers, 1999)."""
    if pattern in text:
        return 0
    char_masks = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for character in text:
        match_mask = char_masks.get(character, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def embed(
    data: np.ndarray, starts: np.ndarray, random_bits: np.ndarray, num_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a CGK walk from each start offset. Return the embedding (one row per step) and the end positions."""
    embedding = np.empty((num_steps, len(starts)), np.uint8)
    positions = starts.copy()
    for step, row in enumerate(embedding):
        data.take(positions, out=row, mode="clip")
        positions += np.frombuffer(
            row.tobytes().translate(random_bits[step % PERIOD]), np.uint8
        )
    return embedding, positions


def _sample_keys(
    embedding: np.ndarray, window_starts: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Hash each sample of each window to a 16-bit key. ``window_starts`` are flat indices into the embedding."""
    keys = np.zeros((len(positions), len(window_starts)), np.uint16)
    for key, steps in zip(keys, positions):
        for step in steps:
            key *= 613
            key += embedding[step:].ravel().take(window_starts, mode="clip")
    return keys


def _table_keys(
    table: int,
    phases: np.ndarray | int,
    first_keys: np.ndarray,
    second_keys: np.ndarray,
) -> np.ndarray:
    return (
        ((table * PERIOD + phases) << 32)
        | (first_keys.astype(np.int64) << 16)
        | second_keys
    )


@dataclass(frozen=True)
class Items:
    """Search strings, concatenated in ``data``, and the index *entries* from which they are embedded.

    Each entry has an item index, a start offset in ``data`` and a window size.
    """

    data: np.ndarray
    offsets: np.ndarray
    entry_items: np.ndarray
    entry_starts: np.ndarray
    entry_windows: np.ndarray

    @classmethod
    def of(cls, items: list[bytes]) -> "Items":
        """Choose entries and window sizes for items of at least ``SMALLEST_WINDOW`` bytes."""
        offsets = lengths_to_offsets([len(item) for item in items])
        entries = []
        for item_index, item in enumerate(items):
            window_size = min(1 << (len(item).bit_length() - 1), LARGEST_WINDOW)
            target_offsets = np.linspace(
                0, 2 * len(item) // 3, ENTRIES_PER_ITEM, dtype=int
            ).tolist()
            starts = sorted(
                {item.rfind(b" ", 0, target) + 1 for target in target_offsets}
            )
            entries += [
                (item_index, offsets[item_index] + start, window_size)
                for start in starts
            ]
        return cls(
            np.frombuffer(b"".join(items), np.uint8), offsets, *np.array(entries).T
        )


@dataclass(frozen=True)
class _Tables:
    """The LSH tables for one walk and window size, stored as sorted ``keys`` with their ``entries``.

    ``phases_seen`` maps each sample key to a bitmask of the phases in which any entry has that key.
    It filters out most windows before the table lookup.
    """

    positions: np.ndarray
    phases_seen: np.ndarray
    keys: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls,
        items: Items,
        window_size: int,
        random_bits: np.ndarray,
        rng: np.random.Generator,
    ) -> "_Tables":
        # A walk takes two steps per byte on average.
        bin_edges = np.linspace(
            0, 2 * window_size, SAMPLES * POSITIONS_PER_SAMPLE + 1
        ).astype(int)
        positions = rng.integers(bin_edges[:-1], bin_edges[1:]).reshape(SAMPLES, -1)
        entries = np.flatnonzero(items.entry_windows == window_size)
        phases_seen = np.zeros((SAMPLES, 1 << 16), np.uint16)
        keys = []
        for phase in range(PERIOD):
            embedding, _ = embed(
                items.data,
                items.entry_starts[entries],
                np.roll(random_bits, -phase, axis=0),
                2 * window_size,
            )
            samples = _sample_keys(embedding, np.arange(len(entries)), positions)
            phases_seen[np.arange(SAMPLES)[:, None], samples] |= 1 << phase
            keys += [
                _table_keys(table, phase, *samples[list(pair)])
                for table, pair in enumerate(_SAMPLE_PAIRS)
            ]
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        return cls(
            positions,
            phases_seen,
            keys[order],
            entries[order % len(entries)].astype(np.int32),
        )

    def collisions(
        self, embedding: np.ndarray, window_starts: np.ndarray, phase_bits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the window start and entry index of every hash collision."""
        samples = _sample_keys(embedding, window_starts, self.positions)
        seen = np.stack(
            [
                (bits.take(keys) & phase_bits) != 0
                for bits, keys in zip(self.phases_seen, samples)
            ]
        )
        candidates = np.flatnonzero(seen.view(np.uint8).sum(axis=0, dtype=np.uint8) > 1)
        first, second = np.array(_SAMPLE_PAIRS).T
        seen = seen[:, candidates]
        tables, window_indices = np.nonzero(seen[first] & seen[second])
        window_indices = candidates[window_indices]
        phases = window_starts[window_indices] // embedding.shape[1] % PERIOD
        keys = _table_keys(
            tables,
            phases,
            samples[first[tables], window_indices],
            samples[second[tables], window_indices],
        )
        lower_bounds = np.searchsorted(self.keys, keys)
        matches = np.flatnonzero(self.keys.take(lower_bounds, mode="clip") == keys)
        counts = (
            np.searchsorted(self.keys, keys[matches], side="right")
            - lower_bounds[matches]
        )
        return (
            np.repeat(window_starts[window_indices[matches]], counts),
            self.entries[concat_ranges(lower_bounds[matches], counts)],
        )


@dataclass(frozen=True)
class Walk:
    """One repetition of the search: random bits (``coins``) by phase and byte, and LSH tables per window size."""

    coins: np.ndarray
    tables: tuple[_Tables, ...]

    @classmethod
    def draw(cls, items: Items, rng: np.random.Generator) -> "Walk":
        """Index the items with new random bits. Each byte advances the walk in half of the phases, so it never stalls."""
        random_bits = rng.permuted(
            np.tile(np.arange(PERIOD, dtype=np.uint8)[:, None] % 2, 256), axis=0
        )
        window_sizes = np.unique(items.entry_windows).tolist()
        return cls(
            random_bits,
            tuple(
                _Tables.build(items, window_size, random_bits, rng)
                for window_size in window_sizes
            ),
        )

    def _embed_lanes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding (one column per lane) and each lane's position at every period boundary."""
        chunks = []
        lane_positions = [np.arange(0, len(data), LANE_BYTES)]
        while (lane_positions[-1] < lane_positions[0] + LANE_BYTES).any():
            chunk, end_positions = embed(data, lane_positions[-1], self.coins, PERIOD)
            chunks.append(chunk)
            lane_positions.append(end_positions)
        chunks.append(
            embed(
                data,
                lane_positions[-1],
                self.coins,
                self.tables[-1].positions.max() + 1,
            )[0]
        )
        return np.concatenate(chunks), np.stack(lane_positions)

    def candidates(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the byte offsets and entry indices of hash collisions for each window size.

        Only windows that start after a space in ``data`` are considered.
        """
        embedding, lane_positions = self._embed_lanes(data)
        num_periods = len(lane_positions) - 1
        num_lanes = embedding.shape[1]
        is_space = embedding[: num_periods * PERIOD + 1] == SPACE
        precedes_word = (is_space[:-1] > is_space[1:]).reshape(
            num_periods, PERIOD, num_lanes
        )
        precedes_word &= (lane_positions[:-1] < lane_positions[0] + LANE_BYTES)[:, None]
        window_starts = np.flatnonzero(precedes_word) + num_lanes
        windows_per_step = np.diff(
            np.searchsorted(window_starts, np.arange(len(is_space) + 1) * num_lanes)
        )
        phase_bits = np.repeat(
            (1 << np.arange(len(is_space)) % PERIOD).astype(np.uint16), windows_per_step
        )
        phases = np.arange(PERIOD)[:, None]
        for tables in self.tables:
            hits, entries = tables.collisions(embedding, window_starts, phase_bits)
            step, lane = np.divmod(hits, num_lanes)
            period, phase = np.divmod(step, PERIOD)
            advances = self.coins[phases, embedding[period * PERIOD + phases, lane]] * (
                phases < phase
            )
            yield lane_positions[period, lane] + advances.sum(
                axis=0, dtype=np.int64
            ), entries
