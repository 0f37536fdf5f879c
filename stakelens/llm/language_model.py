"""Score texts by code length under a context-tree model, with an add-one smoothed unigram baseline.

Both models use counts over all training texts, kept in DataFrames that grow with the corpus. In each
model, a text's log probability is a sum over *keys*: non-negative byte grams or negative word hashes.
Texts are partitioned into blocks. Each block's keys are deduplicated and joined to the model values,
and the results are cogrouped with the block for scoring.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.llm.arrays import row_sums, find_run_offsets
from stakelens.llm.context_tree import (
    MAX_DEPTH,
    SUBTREE_BYTES,
    Crown,
    Level,
    extract_byte_grams,
    compute_subtree_mixtures,
)
from stakelens.llm.tasks import (
    Blocks,
    share,
    count_by_key,
    iter_text_slices,
    to_valid_text,
)
from stakelens.llm.words import Words
from stakelens.sources.folders import snapshot

BLOCK_BYTES = 16 << 20
GRAMS_PER_STEP = 50_000
END_TOKEN = -1


def _extract_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one key per word and end-of-text token, along with per-text offsets."""
    words = Words.between_spaces(texts)
    keys = words.hashes().view(np.int64) | np.iinfo(np.int64).min
    return np.insert(keys, words.offsets[1:], END_TOKEN), words.offsets + np.arange(
        len(words.offsets)
    )


def _count_keys_in_batch(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        np.concatenate(
            [_extract_token_keys(texts)[0], extract_byte_grams(texts, depth)[0]]
        ),
        return_counts=True,
    )


def _aggregate_key_counts(texts_df: DataFrame, depth: int) -> DataFrame:
    """Return every distinct ``key`` across all texts, with its ``count`` in the training texts."""

    def count_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for is_training in batch["trains"].unique():
            keys, counts = _count_keys_in_batch(
                batch["text"].filter(pc.equal(batch["trains"], is_training)), depth
            )
            yield keys, counts * is_training.as_py()

    return count_by_key(texts_df, count_keys)


def _map_subtrees(
    grams_df: DataFrame, depth: int, func: Callable[..., dict], schema: str
) -> DataFrame:
    """Apply ``func`` to the keys and counts of complete subtrees, batching small subtrees together."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size, prev_subtree = [], 0, None
        for batch in batches:
            keys, counts, subtrees = (column.to_numpy() for column in batch.columns)
            offsets = find_run_offsets(subtrees)
            for start, stop in zip(offsets, offsets[1:]):
                if buffer_size >= GRAMS_PER_STEP and subtrees[start] != prev_subtree:
                    yield pa.record_batch(func(*map(np.concatenate, zip(*buffer))))
                    buffer, buffer_size = [], 0
                buffer.append((keys[start:stop], counts[start:stop]))
                buffer_size = buffer_size + stop - start
                prev_subtree = subtrees[start]
        if buffer:
            yield pa.record_batch(func(*map(np.concatenate, zip(*buffer))))

    subtree_key = F.shiftright("key", 8 * (depth - SUBTREE_BYTES)) % (
        1 << 8 * SUBTREE_BYTES
    )
    partitioned_df = grams_df.select(
        "key", "count", subtree_key.alias("subtree")
    ).repartition("subtree")
    return partitioned_df.sortWithinPartitions("subtree").mapInArrow(
        process_partition, schema
    )


def compute_gram_probabilities(grams_df: DataFrame, depth: int) -> DataFrame:
    """Compute the log10 probability (``value``) of each gram ``key`` from its training ``count``."""

    def compute_partial_sums(keys: np.ndarray, counts: np.ndarray) -> dict:
        level = compute_subtree_mixtures(keys, counts, depth)[1]
        return {
            "node": level.nodes,
            "zeros": level.counts[0],
            "ones": level.counts[1],
            "below": level.log_children,
        }

    partial_sums_df = _map_subtrees(
        grams_df,
        depth,
        compute_partial_sums,
        "node long, zeros double, ones double, below double",
    )
    node_totals = (
        partial_sums_df.groupBy("node")
        .sum("zeros", "ones", "below")
        .toArrow()
        .sort_by("node")
    )
    nodes, zeros, ones, log_children = (
        column.to_numpy() for column in node_totals.columns
    )
    broadcast_top_levels = share(
        grams_df.sparkSession,
        Crown.above(Level(nodes, np.stack([zeros, ones]), log_children)),
    )

    def compute_log_probabilities(keys: np.ndarray, counts: np.ndarray) -> dict:
        return {
            "key": keys,
            "value": broadcast_top_levels.value.log10_probabilities(
                keys, counts, depth
            ),
        }

    return _map_subtrees(
        grams_df, depth, compute_log_probabilities, "key long, value double"
    )


def _sum_values_per_text(
    texts_df: DataFrame, blocks: Blocks, values_df: DataFrame, depth: int
) -> DataFrame:
    """Aggregate the values of each text's keys: counts for tokens, log probabilities for grams."""

    def get_distinct_keys(block: pa.Table) -> pa.Table:
        keys = np.empty(0, np.int64)
        for batch in iter_text_slices(block.to_batches()):
            keys = np.sort(
                np.concatenate([keys, _count_keys_in_batch(batch["text"], depth)[0]]),
                kind="stable",
            )
            keys = keys[find_run_offsets(keys)[:-1]]
        return pa.table({"asker": pa.repeat(block["block"][0], len(keys)), "key": keys})

    def score_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        key_index = pd.Index(lookup["key"].to_numpy())
        values = lookup["value"].to_numpy()
        results = []
        for batch in iter_text_slices(block.to_batches()):
            (tokens, token_offsets), (grams, gram_offsets) = _extract_token_keys(
                batch["text"]
            ), extract_byte_grams(batch["text"], depth)
            counts = values[key_index.get_indexer(tokens)]
            columns = {
                "doc_id": batch["doc_id"],
                "trains": batch["trains"],
                "n_tokens": np.diff(token_offsets),
                "n_known": row_sums((counts > 0).astype(np.int64), token_offsets),
                "log_counts": row_sums(np.log10(counts + 1), token_offsets),
                "n_bytes": np.diff(gram_offsets) - 1,
                "score": row_sums(values[key_index.get_indexer(grams)], gram_offsets),
            }
            results.append(
                pa.table(columns).take(
                    np.repeat(np.arange(len(batch)), batch["copies"])
                )
            )
        return pa.concat_tables(results)

    texts_by_block = blocks.of(texts_df).groupBy("block")
    block_keys_df = texts_by_block.applyInArrow(
        get_distinct_keys, "asker int, key long"
    )
    values_by_block = blocks.deal(
        block_keys_df.join(values_df, "key"), "asker"
    ).groupBy("asker")
    schema = "doc_id long, trains boolean, n_tokens long, n_known long, log_counts double, n_bytes long, score double"
    return texts_by_block.cogroup(values_by_block).applyInArrow(score_block, schema)


def score_texts(
    docs_df: DataFrame,
    is_training: Column,
    depth: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score the full ``text`` of every row using models trained on the rows where ``is_training`` is true.

    ``score`` is the log10 probability of the text's bytes and end marker under a context tree of
    ``depth`` bytes, and ``bits_per_byte`` is the corresponding code length. ``base_score`` is the log10
    probability under the unigram model, whose tokens are the ASCII-lowercased words plus one end token.
    ``n_tokens`` is the text's token count, ``n_known`` is how many of those were seen in training, and
    ``train_tokens`` is the total training token count. Words are identified by 63-bit hashes.

    Null texts are treated as empty. Duplicate rows are each counted and returned, null ids are preserved,
    and other columns are dropped. With no training rows, every byte costs eight bits.
    """
    if not SUBTREE_BYTES <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {SUBTREE_BYTES} to {MAX_DEPTH} bytes")
    is_training = is_training.eqNullSafe(True).alias("trains")
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), is_training, to_valid_text().alias("text")
    )
    is_token = F.col("key") < 0
    key_counts = snapshot(
        _aggregate_key_counts(texts_df, depth),
        tokens=F.sum(F.when(is_token, F.col("count"))),
        vocabulary=F.count_if(is_token & (F.col("count") > 0)),
    )
    total_tokens = key_counts.metrics["tokens"] or 0
    vocab_size = key_counts.metrics["vocabulary"]
    token_counts_df = key_counts.rows.where(is_token).select(
        "key", F.col("count").cast("double").alias("value")
    )
    values_df = token_counts_df.union(
        compute_gram_probabilities(key_counts.rows.where(~is_token), depth)
    )

    blocks = Blocks.sized(
        texts_df,
        block_bytes,
        at_least=docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    return _sum_values_per_text(texts_df, blocks, values_df, depth).select(
        "doc_id",
        "trains",
        "n_tokens",
        "n_known",
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
        "score",
        "n_bytes",
        (-F.col("score") / math.log10(2) / (F.col("n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )
