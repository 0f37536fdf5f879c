"""Exact quantiles per group, without collecting a group's values in a single task.

Values are assigned to ordered buckets on a logarithmic scale. A group's bucket counts determine
which bucket contains each target rank, and only those buckets are sorted.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each bucket has a relative width of 0.05%, and all 64-bit integers fit in 180,000 buckets.
BUCKETS_PER_LOG_UNIT = 2048

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}


def _bucket(value: Column) -> Column:
    return F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * BUCKETS_PER_LOG_UNIT
    )


def _contains_quantile(fraction: Fraction, rank_offset: Column, size: Column) -> Column:
    """Check whether the quantile is among the ``size`` sorted values that follow the first ``rank_offset``."""
    target = F.col("observed") * fraction.numerator
    return (rank_offset * fraction.denominator < target) & (
        target <= (rank_offset + size) * fraction.denominator
    )


def summarize_distribution(
    df: DataFrame, group: str, value: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Summarise an integer column per group. Null keys form their own group, and null values aren't ranked.

    The result has the group, its number of ``rows``, the number of non-null values ``observed``,
    their ``mean``, ``min`` and ``max``, and a column per quantile. The quantile of fraction f
    (0 < f <= 1) among n values is the k-th smallest, with k the ceiling of f * n.
    """
    number = F.col("number")
    frequency = F.col("copies")
    size = F.col("size")
    value_counts = df.groupBy(group, F.col(value).alias("number")).agg(
        F.count("*").alias("copies")
    )
    value_counts = value_counts.withColumn("bucket", _bucket(number))

    group_window = Window.partitionBy(group)
    buckets = (
        value_counts.groupBy(group, "bucket")
        .agg(
            F.sum(frequency).alias("rows"),
            F.sum(F.when(number.isNotNull(), frequency).otherwise(0)).alias("size"),
            F.sum(number.cast("decimal(19,0)") * frequency).alias("total"),
            F.min(number).alias("min"),
            F.max(number).alias("max"),
        )
        .select(
            F.col(group).alias("wanted_group"),
            F.col("bucket").alias("wanted_bucket"),
            size,
            (F.sum(size).over(group_window.orderBy("bucket")) - size).alias("before"),
            F.sum("rows").over(group_window).alias("rows"),
            F.sum(size).over(group_window).alias("observed"),
            F.try_divide(
                F.sum("total").over(group_window).cast("double"),
                F.sum(size).over(group_window),
            ).alias("mean"),
            F.min("min").over(group_window).alias("min"),
            F.max("max").over(group_window).alias("max"),
        )
    )
    is_target_bucket = F.col("observed") == 0
    for fraction in quantiles.values():
        is_target_bucket |= _contains_quantile(fraction, F.col("before"), size)

    same_bucket = F.col(group).eqNullSafe(F.col("wanted_group")) & F.col(
        "bucket"
    ).eqNullSafe(F.col("wanted_bucket"))
    bucket_window = Window.partitionBy(group, "bucket").orderBy(number)
    candidates = value_counts.join(
        buckets.filter(is_target_bucket), same_bucket
    ).withColumn(
        "before", F.col("before") + F.sum(frequency).over(bucket_window) - frequency
    )
    return candidates.groupBy(group, "rows", "observed", "mean", "min", "max").agg(
        *[
            F.max(
                F.when(_contains_quantile(fraction, F.col("before"), frequency), number)
            ).alias(name)
            for name, fraction in quantiles.items()
        ]
    )
