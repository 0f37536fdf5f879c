"""Vectorized tokenization and hashing of text batches, without allocating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stakelens.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    unique_per_row,
    load_uint64_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20

_WHITESPACE_TO_SPACE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
)

# Non-ASCII punctuation blocks in UTF-8: (lead byte, min second byte, max second byte, byte width).
# They cover U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
_MULTIBYTE_PUNCTUATION_RANGES = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def get_utf8_char_widths(lead_bytes: np.ndarray) -> np.ndarray:
    """Return the byte width of each UTF-8 character, given its lead byte."""
    return np.searchsorted([0x00, 0xC0, 0xE0, 0xF0], np.arange(256), side="right").take(
        lead_bytes
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = load_uint64_windows(data)
    lengths = ends - starts
    hashes = (
        windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tails = windows[starts[span_ids] + tail_offsets] & _LOW_BYTE_MASKS.take(
        lengths[span_ids] - tail_offsets, mode="clip"
    )
    hashes[long_spans] += row_sums(
        mix64(tails + tail_offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(tail_counts),
    )
    return mix64(hashes)


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    space = pa.scalar(" ", texts.type)
    return get_bytes_and_offsets(pc.binary_join_element_wise(space, space, texts))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with each word stored as a byte span of a shared buffer.

    ``source`` holds each text padded with a space on both sides, starting at its ``text_offsets`` entry.
    ``data`` is a copy with all separators replaced by spaces. ``offsets`` delimits each text's words.
    """

    source: np.ndarray
    text_offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def _split(
        cls, source: np.ndarray, text_offsets: np.ndarray, data: np.ndarray
    ) -> "Words":
        is_space = data == SPACE
        starts, ends = (
            np.ascontiguousarray(
                np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
            )
            + 1
        )
        return cls(
            source,
            text_offsets,
            data,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and tokenize into matches of ``WORD_PATTERN``."""
        source, offsets = _to_padded_bytes(pc.ascii_lower(texts))
        return cls._split(
            source,
            offsets,
            np.frombuffer(bytearray(source).translate(_WHITESPACE_TO_SPACE), np.uint8),
        )

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Lowercase all Unicode letters and tokenize on whitespace and punctuation."""
        source, offsets = _to_padded_bytes(pc.utf8_lower(texts))
        data = np.frombuffer(
            bytearray(source).translate(_ASCII_NON_ALNUM_TO_SPACE), np.uint8
        )
        for (
            lead_byte,
            min_second_byte,
            max_second_byte,
            width,
        ) in _MULTIBYTE_PUNCTUATION_RANGES:
            positions = np.flatnonzero(source == lead_byte)
            positions = positions[
                (source[positions + 1] >= min_second_byte)
                & (source[positions + 1] <= max_second_byte)
            ]
            data[positions[:, None] + np.arange(width)] = SPACE
        return cls._split(source, offsets, data)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def character_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        char_starts = np.flatnonzero(is_utf8_start_byte(self.source))
        text_starts = np.repeat(
            np.searchsorted(char_starts, self.text_offsets[:-1]) + 1,
            np.diff(self.offsets),
        )
        return (
            np.searchsorted(char_starts, self.starts) - text_starts,
            np.searchsorted(char_starts, self.ends) - text_starts,
        )


@dataclass(frozen=True)
class Bags:
    """Bag-of-words representation with a shared vocabulary, so each term is processed once per batch.

    Each text has a row of distinct ``terms`` with their ``counts``. A term ID indexes into
    ``hashes`` and into ``examples``, which points to one occurrence of the term in ``words``.
    """

    words: Words
    hashes: np.ndarray
    examples: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Compute the term frequencies of each text."""
        words = Words.terms(texts)
        term_ids, hashes = pd.factorize(
            words.hashes(), size_hint=len(words.starts) // 4
        )
        example_indices = np.empty(len(hashes), np.int64)
        example_indices[term_ids] = np.arange(len(term_ids))
        return cls(
            words,
            hashes,
            example_indices,
            *unique_per_row(term_ids.astype(np.int32), words.offsets)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of terms in each text, including duplicates."""
        return np.diff(self.words.offsets)

    def character_ngrams(
        self, min_n: int, max_n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the term IDs and hashes of all n-grams for each n. Terms are space-padded on both sides."""
        starts = self.words.starts[self.examples] - 1
        ends = self.words.ends[self.examples] + 1
        data = self.words.data[concat_ranges(starts, ends - starts)]
        char_starts = np.flatnonzero(is_utf8_start_byte(data))
        term_ids = np.repeat(np.arange(len(starts)), ends - starts)[char_starts]
        characters = (
            load_uint64_windows(data)[char_starts]
            & _LOW_BYTE_MASKS[np.diff(char_starts, append=len(data))]
        )
        hashes = np.full(len(char_starts) + 1, GOLDEN_GAMMA)
        for n in range(1, max_n + 1):
            hashes = mix64(hashes[:-1] + characters[n - 1 :])
            if n >= min_n:
                valid_starts = np.flatnonzero(
                    term_ids[: len(hashes)] == term_ids[n - 1 :]
                )
                yield term_ids[valid_starts], hashes[valid_starts]
