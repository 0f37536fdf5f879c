"""Skew-tolerant joins for data where one key holds a large share of the rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A partition is skewed if it exceeds this multiple of the mean size. Spark splits partitions at a factor of five.
SKEW_FACTOR = 2


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup_df`` that was aggregated by ``key``.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A plain join would reuse the aggregate's partitioning, leaving the hot key in one
    task. Adding the key's hash to the join keys forces a separate shuffle of the lookup table. Spark
    still broadcasts the table if runtime statistics show that it is small.
    """
    key_hash = F.xxhash64(key)
    joined = rows.withColumn("key_hash", key_hash).join(
        lookup_df.withColumn("key_hash", key_hash), [key, "key_hash"], how
    )
    return joined.drop("key_hash")


def is_skewed(rows: DataFrame, key: str, value_col: str) -> bool:
    """Return whether shuffling by ``key`` would skew the distinct values of ``value_col`` across partitions.

    If not, the extra shuffle in :func:`lookup_join` is unnecessary. The check reads two columns
    and shuffles only a small sketch per partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.groupBy(F.pmod(F.hash(key), F.lit(num_partitions))).agg(
        F.approx_count_distinct(value_col).alias("size")
    )
    return bool(
        sizes.agg(F.max("size") * num_partitions > F.sum("size") * SKEW_FACTOR).first()[
            0
        ]
    )


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key doesn't occur in ``other``. Null keys never match, so those rows are kept."""
    return lookup_join(rows, other.select(key).distinct(), key, "left_anti")


def unseen(rows: DataFrame, *known: DataFrame) -> DataFrame:
    """Return the distinct rows absent from all ``known`` tables, using null-safe equality on the columns of ``rows``.

    Unlike ``subtract``, which joins first, this deduplicates map-side before its only shuffle.
    """
    seen_dfs = [df.select(*rows.columns, F.lit(True).alias("seen")) for df in known]
    grouped = union_all([rows.withColumn("seen", F.lit(False)), *seen_dfs]).groupBy(
        rows.columns
    )
    return (
        grouped.agg(F.bool_or("seen").alias("seen")).filter(~F.col("seen")).drop("seen")
    )


def not_in(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter rows by ``key NOT IN (SELECT key FROM other)``, following SQL's null semantics.

    Any null in ``other`` makes the result empty, and a null key is kept only if ``other`` is empty. Spark's
    built-in null-aware anti join broadcasts ``other`` regardless of size; this one can use a shuffle join.
    """
    is_null = F.col(key).isNull()
    passes_null_check = ~other.filter(is_null).exists() & (~is_null | ~other.exists())
    return anti_join(rows.filter(passes_null_check), other, key)


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in ``other``. No shuffle is needed if ``other`` is materialised and small."""
    return lookup_join(rows, other.select(key), key, "left_semi")


def count_occurrences(rows: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count_col``.

    A join's row count is a sum of products of these counts, so the joined pairs need not be materialised.
    """
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_col))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
