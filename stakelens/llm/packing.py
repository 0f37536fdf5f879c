"""Pack documents into training sequences so that related texts share a context (based on Staniszewski et al., 2023).

The corpus is partitioned into shards, each with its own BM25 index. A random shard of a large corpus
would contain no related documents, so sharding uses document metadata such as the source.
Each context window starts with a seed document and is filled with the top-scoring unused results for
the seed's query. A document that overflows is split and its remainder seeds the next window, so every
window in a shard is full except the last.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.arrays import to_binary_array, lengths_to_offsets
from stakelens.llm.bm25 import CorpusStatistics, ShardIndex, compute_corpus_statistics
from stakelens.llm.tasks import partition_by_topic, release_memory, share, to_valid_text
from stakelens.llm.tokenization import Encoder

SHARD_BYTES = 4 << 20

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_PART_ROWS = 100_000


def compute_retrieval_order(
    index: ShardIndex, token_counts: np.ndarray, window: int, query_terms: int
) -> np.ndarray:
    """Return row indices in packing order, given each document's token count. Ties go to the earlier row."""
    used_mask = np.zeros(len(token_counts))
    order = []
    window_offset = 0
    scores = None
    for _ in range(len(token_counts)):
        starts_window = window_offset == 0
        row = int((used_mask if starts_window else scores).argmax())
        order.append(row)
        used_mask[row] = -np.inf
        windows_filled, window_offset = divmod(
            window_offset + int(token_counts[row]), window
        )
        if starts_window or windows_filled:
            scores = index.scores(row, query_terms) + used_mask
        else:
            scores[row] = -np.inf
    return np.array(order)


def compute_sequence_offsets(n_tokens: int, window: int) -> np.ndarray:
    """Return offsets that split tokens into full windows, then power-of-two lengths that batch without padding."""
    n_full, remainder = divmod(n_tokens, window)
    return lengths_to_offsets(
        [window] * n_full
        + [
            1 << bit
            for bit in reversed(range(remainder.bit_length()))
            if remainder >> bit & 1
        ]
    )


class _Packer:
    def __init__(
        self,
        encoder: Encoder,
        statistics: CorpusStatistics,
        eos_id: int,
        window: int,
        query_terms: int,
    ):
        self.encoder = encoder
        self.statistics = statistics
        self.end = np.array([eos_id], "<u4")
        self.window = window
        self.query_terms = query_terms

    def _pieces(self, docs: pa.RecordBatch, first_sequence_id: int) -> pa.RecordBatch:
        token_ids, token_offsets = self.encoder.encode(docs["text"])
        release_memory()
        token_counts = np.diff(token_offsets) + 1
        order = compute_retrieval_order(
            ShardIndex(docs["text"], self.statistics),
            token_counts,
            self.window,
            self.query_terms,
        )
        tokens_by_doc = np.split(token_ids, token_offsets[1:-1])
        stream = np.concatenate(
            [tokens for row in order for tokens in (tokens_by_doc[row], self.end)]
        )

        doc_offsets = lengths_to_offsets(token_counts[order])
        seq_offsets = compute_sequence_offsets(len(stream), self.window)
        boundaries = np.union1d(doc_offsets, seq_offsets)
        doc_indices, seq_indices = (
            np.searchsorted(offsets, boundaries[:-1], side="right") - 1
            for offsets in (doc_offsets, seq_offsets)
        )
        pieces = {
            "doc_id": docs["doc_id"].take(order[doc_indices]),
            "start": boundaries[:-1] - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": token_counts[order[doc_indices]],
            "sequence_id": first_sequence_id + seq_indices,
            "offset": boundaries[:-1] - seq_offsets[seq_indices],
            "ids": to_binary_array(stream, boundaries).cast(pa.binary()),
        }
        return pa.record_batch(pieces)

    def pack(self, shard: pa.Table, shard_bytes: int) -> Iterator[pa.RecordBatch]:
        """Yield the packed pieces of one shard, in multiple batches if duplicate rows make it too large."""
        docs = (
            shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        cumulative_rows = np.cumsum(docs["copies"].to_numpy())
        byte_sizes = pc.binary_length(docs["text"]).to_numpy() + 1
        next_sequence_id = docs["block"][0].as_py() << 32
        n_packed = 0
        while n_packed < cumulative_rows[-1]:
            row_indices = np.searchsorted(
                cumulative_rows,
                np.arange(n_packed, min(n_packed + _PART_ROWS, cumulative_rows[-1])),
                side="right",
            )
            row_indices = row_indices[
                : np.searchsorted(np.cumsum(byte_sizes[row_indices]), 2 * shard_bytes)
                + 1
            ]
            pieces = self._pieces(docs.take(row_indices), next_sequence_id)
            yield pieces
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            n_packed = n_packed + len(row_indices)


def pack_sequences(
    docs: DataFrame,
    tokenizer_definition: str,
    eos_id: int,
    window: int = 2048,
    query_terms: int = 32,
    shard_bytes: int = SHARD_BYTES,
    shard_by: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and pack the result into sequences of at most ``window`` tokens.

    Returns one row per document piece: its ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its token
    ``ids`` as little-endian 32-bit integers. Every sequence length is ``window`` or a power of two. A
    seed's query consists of its top ``query_terms`` terms by weight, including ties. When scores tie or
    no document matches, the smallest id comes first. The result does not depend on how ``docs`` is partitioned.

    Documents are grouped into shards by whichever ``shard_by`` columns exist in ``docs``. A site or
    cluster id makes a good shard key. Groups can be any size, and null is treated as a regular value.

    ``tokenizer_definition`` is the tokenizer's JSON. A null text is treated as empty and produces only the
    EOS token. Duplicate rows are packed once per occurrence, null ids pass through, and other columns are dropped.
    """
    packer = _Packer(
        Encoder(tokenizer_definition),
        compute_corpus_statistics(docs),
        eos_id,
        window,
        query_terms,
    )
    shared_packer = share(docs.sparkSession, packer)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from shared_packer.value.pack(
            pa.Table.from_batches(list(batches)), shard_bytes
        )
        release_memory()

    shard_key = F.concat_ws(
        "\t", *[F.col(name).cast("string") for name in shard_by if name in docs.columns]
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        to_valid_text().alias("text"),
        shard_key.alias("topic"),
    )
    return (
        partition_by_topic(texts, shard_bytes)
        .groupBy("block")
        .applyInArrow(pack_shard, PIECE_SCHEMA)
    )
