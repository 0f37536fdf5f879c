"""Bloom filter joins of full documents to a sparse table, without shuffling documents that cannot match."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.arrays import to_list_array
from stakelens.sources.folders import Written

# 16 MB. Above roughly ten million keys the false positive rate rises, but there are never false negatives.
MAX_SLOTS = 1 << 21
KEYS_PER_SLOT = 4

# The low 18 bits of a hash select three bits in a 64-bit slot; the remaining bits select the slot.
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12), 18


def _slot_index(key_hash: Column, n_slots: int) -> Column:
    return (F.shiftrightunsigned(key_hash, _SLOT_SHIFT) % n_slots).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes, with at most ``MAX_SLOTS`` slots."""

    slots: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each unsigned hash may be in the filter."""
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << ((hashes >> shift) & 63) for shift in _BIT_SHIFTS]
        )
        return (
            self.slots.view(np.uint64)[(hashes >> _SLOT_SHIFT) % len(self.slots)]
            & masks
        ) == masks


def build_bloom_filter(table: Written, key_hash: Column) -> BloomFilter:
    """Build a Bloom filter from the ``key_hash`` of each row in ``table``."""
    slots = np.zeros(min(table.count // KEYS_PER_SLOT + 1, MAX_SLOTS), np.int64)
    slot_masks = (
        table.rows.groupBy(_slot_index(key_hash, len(slots)))
        .agg(F.bit_or(_bit_mask(key_hash)))
        .toArrow()
    )
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return BloomFilter(slots)


def _to_scalar_subquery(spark: SparkSession, values: np.ndarray) -> Column:
    # A scalar subquery sends the array to the tasks without inlining it in the query plan.
    return spark.createDataFrame(
        pa.table({"values": to_list_array(values, np.array([0, len(values)]))})
    ).scalar()


def split_by_bloom_filter(
    df: DataFrame, table: Written, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``table`` and rows whose key is null or definitely absent."""
    key_hash = F.xxhash64(F.col(key).cast(table.rows.schema[key].dataType))
    slots = build_bloom_filter(table, key_hash).slots
    mask = _bit_mask(key_hash)
    slot_value = F.get(
        _to_scalar_subquery(df.sparkSession, slots), _slot_index(key_hash, len(slots))
    )
    may_match = F.col(key).isNotNull() & (slot_value.bitwiseAND(mask) == mask)
    return df.filter(may_match), df.filter(~may_match)


def bloom_left_join(df: DataFrame, table: Written, key: str) -> DataFrame:
    """Left join ``df`` to ``table``, shuffling only the rows that may match."""
    candidates, unmatched = split_by_bloom_filter(df, table, key)
    return candidates.join(table.rows, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def bloom_anti_join(df: DataFrame, table: Written, key: str) -> DataFrame:
    """Anti join ``df`` against ``table``, shuffling only the rows that may match."""
    candidates, unmatched = split_by_bloom_filter(df, table, key)
    return unmatched.unionByName(candidates.join(table.rows, key, "left_anti"))
