"""Batch tokenization with a word-level cache, so the tokenizer only runs on cache misses."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stakelens.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

# A worker clears its cache of words and token ids when it exceeds this size.
CACHE_BYTES = 48 << 20

# Uncached words are concatenated in groups of this size to amortise the tokenizer's per-call overhead.
WORDS_PER_CALL = 256

_OTHER, _BLANK, _LETTER, _STOP, _VISIBLE = range(5)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if character in " \t\n\r":
        return _BLANK
    if character in ".,;:!?":
        return _STOP
    if 0x20 < byte < 0x7F:
        return _LETTER if character.isalpha() else _VISIBLE
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    return _VISIBLE if byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3) else _OTHER


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _is_byte_level_bpe(definition: dict) -> bool:
    """Check for a plain byte-level BPE, whose tokens reproduce the text and never span our word boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_are_simple = all(
        not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and token["content"].isascii()
        and not set(token["content"]) & set(" \t\n\r.,;:!?")
        for token in definition["added_tokens"]
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition.get("normalizer"))
        and not (
            model.get("dropout")
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and added_tokens_are_simple
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, given a JSON ``definition``.

    A byte-level BPE always splits before the last whitespace preceding a visible character, and between
    a letter and sentence punctuation. Texts are split into words at those boundaries, and each distinct
    word is encoded once. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.by_words = _is_byte_level_bpe(json.loads(definition))
        self.seen: list[pa.RecordBatch] = []

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text.decode()], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words and split the ids by byte length. Tokens must not span adjacent words."""
        data, offsets = get_bytes_and_offsets(words)
        ids = self._encode_each(
            to_binary_array(data, np.append(offsets[:-1:WORDS_PER_CALL], len(data)))
        ).flatten()
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            ),
        )

    def _learn(self, words: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(words)
        byte_classes = np.frombuffer(
            data.tobytes().translate(_BYTE_CLASSES) + bytes(1), np.uint8
        )
        starts = offsets[:-1]
        can_concat = (
            (byte_classes[starts] == _BLANK)
            & (byte_classes[starts + 1] > _BLANK)
            & (np.diff(offsets) > 1)
        )
        for mask, encode in (
            (can_concat, self._encode_joined),
            (~can_concat, self._encode_each),
        ):
            if len(selected_words := words.filter(mask)):
                self.seen.append(
                    pa.record_batch(
                        {"word": selected_words, "ids": encode(selected_words)}
                    )
                )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding any cache misses. ``words`` must be distinct."""
        if sum(batch.nbytes for batch in self.seen) > CACHE_BYTES:
            self.seen.clear()

        def lookup_cached(batches: list[pa.RecordBatch]) -> pa.Table:
            cache = pa.Table.from_batches(
                batches, pa.schema({"word": words.type, "ids": pa.list_(pa.uint32())})
            )
            return pa.table(
                {"place": pc.index_in(cache["word"], words), "ids": cache["ids"]}
            ).drop_null()

        cache_hits = lookup_cached(self.seen)
        num_old_batches = len(self.seen)
        is_cache_miss = np.ones(len(words), bool)
        is_cache_miss[cache_hits["place"].to_numpy()] = False
        self._learn(words.filter(is_cache_miss))
        return (
            pa.concat_tables([cache_hits, lookup_cached(self.seen[num_old_batches:])])
            .sort_by("place")["ids"]
            .combine_chunks()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened uint32 token ids and the offset of each text within them."""
        data, offsets = get_bytes_and_offsets(texts)
        if not self.by_words or not len(data):
            ids = self._encode_each(to_binary_array(data, offsets))
            return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (byte_classes[:-1] == _BLANK) & (byte_classes[1:] > _BLANK)
        is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _STOP
        )
        # The lookahead from a text's last byte must not cross into the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ].astype(np.int64)
