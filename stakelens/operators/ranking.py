"""Global ranks, running totals and concentration metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stakelens.operators.picks import argmax
from stakelens.sources.folders import snapshot


def global_time_window(time_col: str) -> WindowSpec:
    """Return an unpartitioned window for a table aggregated to one row per epoch, day, week, export or run.

    It runs in a single task, but its row count is bounded by the time span, regardless of source data volume.
    """
    return Window.orderBy(time_col)


def with_global_rank(df: DataFrame, order: Sequence[Column], weight: str) -> DataFrame:
    """Rank all rows by ``order``, which must have no ties, and compute a running total of ``weight``.

    Adds ``position`` (1-based), the ``cumulative`` weight including the row, and the ``total``
    weight. Range partitions are sorted in parallel and offset by the totals of preceding partitions.
    Spark picks the range boundaries by sampling, so the partitions are materialized before being read twice.
    """
    partitioned_df = snapshot(
        df.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ).rows
    partition_totals = partitioned_df.groupBy("range").agg(
        F.count("*").alias("rows"), F.sum(weight).alias("weight")
    )
    running_window = Window.orderBy("range")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        "range",
        (F.sum("rows").over(running_window) - F.col("rows")).alias("rows_before"),
        (F.sum("weight").over(running_window) - F.col("weight")).alias("weight_before"),
        F.sum("weight").over(unbounded_window).alias("total"),
    )
    partition_window = Window.partitionBy("range").orderBy(*order)
    # Safe to broadcast: there is one row of offsets per shuffle partition.
    return partitioned_df.join(F.broadcast(offsets), "range").select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(partition_window)).alias(
            "position"
        ),
        (F.col("weight_before") + F.sum(weight).over(partition_window)).alias(
            "cumulative"
        ),
        "total",
    )


def compute_concentration(
    df: DataFrame, group: str, member: str, weight: str | None = None
) -> DataFrame:
    """Measure how concentrated each group's rows are among its members, optionally weighted by ``weight``.

    The result has the group, its ``total`` rows and number of ``members``; the ``top`` member
    (ties broken by smallest value) with ``top_rows`` and ``top_share``; and ``concentration``, the
    sum of all members' squared shares (the Herfindahl-Hirschman index).
    """
    row_count = F.col("count")
    group_stats = (
        df.groupBy(group, member)
        .agg((F.sum(weight) if weight else F.count("*")).alias("count"))
        .groupBy(group)
        .agg(
            F.sum(row_count).alias("total"),
            F.count("*").alias("members"),
            argmax(member, row_count).alias("top"),
            F.max(row_count).alias("top_rows"),
            F.sum(row_count.cast("decimal(18,0)") * row_count)
            .cast("double")
            .alias("squares"),
        )
    )
    shares = {
        "top_share": F.col("top_rows") / F.col("total"),
        "concentration": F.col("squares") / F.pow("total", 2),
    }
    return group_stats.withColumns(shares).drop("squares")
