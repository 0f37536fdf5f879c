"""Helpers for running vectorised text processing in Spark tasks, one bounded slice at a time."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stakelens.llm.arrays import row_sums, find_run_offsets
from stakelens.operators.ranking import with_global_rank
from stakelens.sources.folders import snapshot

# Target slice size. Vectorised code needs a few dozen times this much memory. A longer text gets its own slice.
SLICE_BYTES = 1 << 20

# Number of keys a task buffers before merging them. The buffer is flushed if more than half remain.
TALLY_KEYS = 2_000_000

# Maximum bytes of text per task when assigning blocks, and the estimated overhead per row.
TASK_BYTES = 256 << 20
_ROW_OVERHEAD_BYTES = 64


def to_valid_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses workers, so peak usage would otherwise accumulate across jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def compute_slice_bounds(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Split a text column at row boundaries into slices of about ``slice_bytes`` bytes."""
    offsets = find_run_offsets(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    ).tolist()
    return [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``slice_bytes`` bytes of ``text`` each."""
    for batch in batches:
        for bounds in compute_slice_bounds(batch["text"], slice_bytes):
            yield batch[bounds]
        release_memory()


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: DataType | str,
    text: Column,
    *other_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to bounded slices of ``text`` and any other columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[bounds] for column in columns))
            for bounds in compute_slice_bounds(columns[0])
        ]
        release_memory()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()(
        text, *other_cols
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    keys = keys[order]
    offsets = find_run_offsets(keys)
    return keys[offsets[:-1]], row_sums(counts[order], offsets)


def count_by_key(
    df: DataFrame,
    count_func: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    """Sum ``count`` per ``key`` over the (keys, counts) arrays that ``count_func`` produces for each slice.

    Tasks pre-aggregate their slices (a map-side combine), so a hot key shuffles only about one row per task.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts, num_buffered = [], 0
        for batch in iter_text_slices(batches):
            for keys, counts in count_func(batch):
                partial_counts.append((keys, counts))
                num_buffered += len(keys)
            if num_buffered > TALLY_KEYS:
                partial_counts = [_merge_counts(partial_counts)]
                num_buffered = len(partial_counts[0][0])
                if num_buffered > TALLY_KEYS // 2:
                    yield pa.record_batch(list(partial_counts.pop()), ["key", "count"])
                    num_buffered = 0
        if partial_counts:
            yield pa.record_batch(list(_merge_counts(partial_counts)), ["key", "count"])

    return (
        df.mapInArrow(aggregate_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _total_bytes() -> Column:
    return F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)


@dataclass(frozen=True)
class Blocks:
    """An even partitioning of rows into ``count`` blocks, assigned round-robin to ``tasks`` tasks."""

    count: int
    tasks: int

    @classmethod
    def sized(cls, df: DataFrame, block_bytes: int, at_least: int = 1) -> "Blocks":
        """Plan blocks of about ``block_bytes`` of ``text``. Larger inputs get more tasks, not larger ones."""
        total_bytes = df.agg(_total_bytes()).first()[0] or 0
        return cls.counting(
            df.sparkSession,
            max(math.ceil(total_bytes / block_bytes), at_least),
            block_bytes,
        )

    @classmethod
    def counting(
        cls, spark: SparkSession, num_blocks: int, block_bytes: int
    ) -> "Blocks":
        """Plan ``num_blocks`` blocks of about ``block_bytes`` each."""
        blocks_per_task = max(
            min(num_blocks // get_shuffle_partitions(spark), TASK_BYTES // block_bytes),
            1,
        )
        return cls(num_blocks, math.ceil(num_blocks / blocks_per_task))

    def deal(self, df: DataFrame, block_col: str) -> DataFrame:
        """Repartition by the block id in ``block_col``. Hash partitioning would distribute blocks unevenly."""
        return df.repartitionById(self.tasks, block_col)

    def of(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column and repartition by it.

        The block is a hash of all columns, so duplicate texts with different ids spread across blocks
        and task retries are deterministic. Identical rows are deduplicated and counted in ``copies``.
        """
        block_id = F.pmod(F.xxhash64(*df.columns), F.lit(self.count)).cast("int")
        return self.merged(df.select(block_id.alias("block"), "*"))

    def merged(self, df: DataFrame) -> DataFrame:
        """Repartition by the existing ``block`` column and deduplicate rows, counting them in ``copies``."""
        return (
            self.deal(df, "block").groupBy(df.columns).agg(F.count("*").alias("copies"))
        )


def partition_by_topic(df: DataFrame, block_bytes: int) -> DataFrame:
    """Partition like :meth:`Blocks.of`, but co-locate rows with the same ``topic`` and drop that column.

    Topics get consecutive byte ranges in sort order, and the total range is split into equal blocks.
    A row's hash sets its offset within its topic, so a large topic spreads evenly over many blocks
    while adjacent small topics share one. Null is treated as a regular topic.
    """
    keyed_df = df.withColumn("topic_key", F.xxhash64("topic"))
    output_cols = df.drop("topic").columns
    topics = keyed_df.groupBy("topic_key", "topic").agg(_total_bytes().alias("bytes"))
    topic_sizes = topics.groupBy("topic_key").agg(
        F.min("topic").alias("topic"), F.sum("bytes").alias("bytes")
    )
    ranked_topics = with_global_rank(
        topic_sizes, [F.col("topic"), F.col("topic_key")], "bytes"
    )
    topic_ranges = snapshot(
        ranked_topics.select("topic_key", "bytes", "cumulative"), size=F.sum("bytes")
    )
    total_bytes = topic_ranges.metrics["size"] or 1
    blocks = Blocks.counting(
        df.sparkSession, math.ceil(total_bytes / block_bytes), block_bytes
    )

    byte_offset = (
        F.col("cumulative")
        - F.col("bytes")
        + F.pmod(F.xxhash64(*output_cols), F.col("bytes"))
    )
    block_id = F.call_function(
        "div", byte_offset, F.lit(math.ceil(total_bytes / blocks.count))
    ).cast("int")
    return blocks.merged(
        keyed_df.join(topic_ranges.rows, "topic_key").select(
            block_id.alias("block"), *output_cols
        )
    )


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, along with its class. Each worker keeps one copy for the job."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
