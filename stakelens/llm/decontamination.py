"""Detect documents that contain an exact or approximate match of a benchmark item.

Texts are normalised to lowercase terms separated by single spaces, so case, punctuation and
whitespace do not count as edits. The CGK search generates candidate windows, which are verified by
exact edit distance. The benchmark is indexed in blocks of bounded size, and the documents are scanned
once per block without a shuffle.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stakelens.llm.arrays import lengths_to_offsets
from stakelens.llm.cgk import (
    SMALLEST_WINDOW,
    Items,
    Walk,
    edit_distance_lower_bound,
    substring_distance,
)
from stakelens.llm.sieve import bloom_anti_join
from stakelens.llm.tasks import (
    share,
    iter_text_slices,
    unique_column_name,
    to_valid_text,
)
from stakelens.llm.words import SPACE, Words
from stakelens.session import new_scratch_path
from stakelens.sources.folders import snapshot, write_folder

log = logging.getLogger(__name__)

# These limit the size of a block's index: 17 kB per item per walk, plus the items themselves.
ITEMS_PER_BLOCK = 2_000
BYTES_PER_BLOCK = 4 << 20
MAX_WALKS = 12

# Number of randomly edited items used to estimate an index's recall.
RECALL_PROBES = 1_000

LEAK_SCHEMA = "doc_id long, text_key long, item_id long, edits long"

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and recall settings for leak detection.

    A passage is a leak if its edit distance to an item is at most ``max_edit_rate`` times the item's length.
    Walks are added until recall reaches ``target_recall`` on passages with ``recall_edit_rate`` random
    edits per character. Exact matches are always found; recall drops as the number of edits grows.
    Items shorter than ``min_item_bytes`` are skipped because they could match by chance.
    """

    max_edit_rate: float = 0.15
    recall_edit_rate: float = 0.05
    target_recall: float = 0.95
    min_item_bytes: int = 24
    seed: int = 0


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of the texts' terms, each prefixed with one space, and per-text offsets."""
    words = Words.terms(texts)
    non_space = words.data != SPACE
    return (
        words.data[:-1][non_space[:-1] | non_space[1:]],
        lengths_to_offsets(words.ends - words.starts + 1)[words.offsets],
    )


@dataclass(frozen=True)
class BenchmarkIndex:
    """A search index over one block of normalised benchmark items, with their ids and CGK walks."""

    ids: list[int | None]
    texts: list[str]
    items: Items
    walks: tuple[Walk, ...]
    max_edit_rate: float

    def _candidates(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return distinct candidate matches as rows of (text index, item index, start position in ``data``)."""
        positions, entries = map(
            np.concatenate,
            zip(*(hits for walk in self.walks for hits in walk.candidates(data))),
        )
        item_indices = self.items.entry_items[entries]
        starts = positions - (
            self.items.entry_starts[entries] - self.items.offsets[item_indices]
        )
        return np.unique(
            np.stack(
                [
                    np.searchsorted(offsets, positions, side="right") - 1,
                    item_indices,
                    starts,
                ],
                axis=1,
            ),
            axis=0,
        )

    def _distance(self, item: str, window: str) -> int:
        """Return the exact edit distance, or a lower bound if that already exceeds the match threshold."""
        lower_bound = 0 if item in window else edit_distance_lower_bound(item, window)
        return (
            lower_bound
            if lower_bound > self.max_edit_rate * len(item)
            else substring_distance(item, window)
        )

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance found for each matching (text index, item index) pair."""
        data, offsets = normalise_texts(texts)
        if not len(data):
            return {}
        item_sizes = np.diff(self.items.offsets)
        leaks = {}
        distance_cache = {}
        for row, item_idx, start in self._candidates(data, offsets).tolist():
            max_edits = (
                leaks.get(
                    (row, item_idx),
                    int(self.max_edit_rate * len(self.texts[item_idx])) + 1,
                )
                - 1
            )
            if max_edits < 0:
                continue
            padding = math.ceil(self.max_edit_rate * item_sizes[item_idx])
            window = data[
                max(start - padding, offsets[row]) : min(
                    start + item_sizes[item_idx] + padding, offsets[row + 1]
                )
            ]
            pair = self.texts[item_idx], window.tobytes().decode(errors="ignore")
            if pair not in distance_cache:
                distance_cache[pair] = self._distance(*pair)
            if distance_cache[pair] <= max_edits:
                leaks[row, item_idx] = distance_cache[pair]
        return leaks


def _apply_random_edits(text: str, edit_rate: float, rng: np.random.Generator) -> str:
    """Apply random character substitutions, insertions and deletions to the text."""
    characters = list(text)
    for position in rng.choice(len(text), int(edit_rate * len(text)), replace=False):
        random_char = text[rng.integers(len(text))]
        characters[position] = (random_char, random_char + text[position], "")[
            rng.integers(3)
        ]
    return "".join(characters)


def build_index(block: list[Row], config: MatchConfig) -> BenchmarkIndex | None:
    """Index (``item_id``, ``text``) rows, adding walks to reach the target recall. Return None if all are too short."""
    data, offsets = normalise_texts(pa.array([row.text for row in block], pa.string()))
    encoded = [
        data[start + 1 : stop].tobytes() for start, stop in zip(offsets, offsets[1:])
    ]
    valid_indices = [
        i
        for i, item in enumerate(encoded)
        if len(item) >= max(config.min_item_bytes, SMALLEST_WINDOW)
    ]
    if len(valid_indices) < len(block):
        log.warning(
            "%d benchmark items are too short to be searched for",
            len(block) - len(valid_indices),
        )
    if not valid_indices:
        return None
    ids = [block[i].item_id for i in valid_indices]
    texts = [encoded[i].decode() for i in valid_indices]
    items = Items.of([encoded[i] for i in valid_indices])
    rng = np.random.default_rng(config.seed)

    probe_indices = np.resize(rng.permutation(len(texts)), RECALL_PROBES).tolist()
    edit_rate = min(config.recall_edit_rate, config.max_edit_rate)
    missed = [
        (item_idx, _apply_random_edits(texts[item_idx], edit_rate, rng))
        for item_idx in probe_indices
    ]
    walks = []
    while not walks or len(missed) > (1 - config.target_recall) * RECALL_PROBES:
        if len(walks) == MAX_WALKS:
            log.warning(
                "%d walks reach a recall of only %.3f",
                MAX_WALKS,
                1 - len(missed) / RECALL_PROBES,
            )
            break
        walks.append(Walk.draw(items, rng))
        walk_index = BenchmarkIndex(
            ids, texts, items, (walks[-1],), config.max_edit_rate
        )
        matches = walk_index.search(pa.array([text for _, text in missed]))
        missed = [
            probe for row, probe in enumerate(missed) if (row, probe[0]) not in matches
        ]
    log.info(
        "Indexed %d items with %d walks, for a recall of %.3f",
        len(ids),
        len(walks),
        1 - len(missed) / RECALL_PROBES,
    )
    return BenchmarkIndex(ids, texts, items, tuple(walks), config.max_edit_rate)


def _iter_item_blocks(
    items: Iterable[Row], items_per_block: int
) -> Iterator[list[Row]]:
    block, size = [], 0
    for item in items:
        block.append(item)
        size += len(item.text)
        if len(block) >= items_per_block or size >= BYTES_PER_BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _scan_for_leaks(
    texts_df: DataFrame, index: BenchmarkIndex, output_path: str
) -> None:
    broadcast_index = share(texts_df.sparkSession, index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            if leaks := broadcast_index.value.search(batch["text"]):
                row_indices, item_indices = zip(*leaks)
                matches = batch.select(["doc_id", "text_key"]).take(list(row_indices))
                matches = matches.append_column(
                    "item_id",
                    pa.array(
                        [broadcast_index.value.ids[i] for i in item_indices], pa.int64()
                    ),
                )
                yield matches.append_column(
                    "edits", pa.array(leaks.values(), pa.int64())
                )

    write_folder(texts_df.mapInArrow(search_partition, LEAK_SCHEMA), output_path)
    broadcast_index.unpersist()


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document row and distinct benchmark item found in its ``text``.

    The output columns are ``doc_id``, ``text_key`` (the text's hash), ``item_id`` and ``edits`` (the minimum
    edit distance). Null texts match nothing, null ids are preserved, and other columns are dropped.
    """
    spark = docs_df.sparkSession
    text = to_valid_text()
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_key"),
        text.alias("text"),
    )
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), text.alias("text")
    ).distinct()
    # Group items of similar length into the same block, so that each block needs few window sizes.
    sorted_items = items_df.orderBy(
        F.length("text"), "text", "item_id"
    ).toLocalIterator()
    output_paths = []
    for block in _iter_item_blocks(sorted_items, items_per_block):
        if index := build_index(block, config):
            output_paths.append(new_scratch_path(spark, "leaks"))
            _scan_for_leaks(texts_df, index, output_paths[-1])
    return spark.read.schema(LEAK_SCHEMA).parquet(*output_paths)


def build_contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, sorted ``item_ids`` and ``min_edits`` for each document row.

    Rows with the same id, including null, share one result. An empty benchmark flags no rows.
    """
    leaks_by_doc = find_leaks(docs_df, benchmark_df, config).groupBy(
        F.col("doc_id").alias("leaking")
    )
    summary_df = leaks_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("min_edits"),
    )
    ids_df = docs_df.select(F.col("doc_id").cast("long"))
    return ids_df.join(
        summary_df, F.col("doc_id").eqNullSafe(F.col("leaking")), "left"
    ).select(
        "doc_id",
        F.col("min_edits").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        "min_edits",
    )


def remove_contaminated_docs(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Clean rows are kept even if they share an id with one."""
    join_key = unique_column_name(docs_df, "leak_key")
    leak_keys_df = (
        find_leaks(docs_df, benchmark_df, config)
        .select(F.struct("doc_id", "text_key").alias(join_key))
        .distinct()
    )
    key_expr = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(to_valid_text()).alias("text_key"),
    )
    return bloom_anti_join(
        docs_df.withColumn(join_key, key_expr), snapshot(leak_keys_df), join_key
    ).drop(join_key)
