"""Block production by consensus client, and validator switches between clients.

Callers that have materialised :func:`daily_blocks` or :func:`build_client_history` can pass the
result as ``daily_counts`` or ``history`` to avoid rescanning the proposals.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.chain import slot_date
from stakelens.functions.utc import as_utc, truncate_to_month
from stakelens.operators.ranking import compute_concentration
from stakelens.operators.sequences import find_streaks, with_previous
from stakelens.sources.folders import snapshot
from stakelens.staging.blocks import get_client_guesses, deduplicate_blocks

ROLLING_DAYS = 30
FORECAST_DAYS = 30


def compute_monthly_diversity(
    proposals: DataFrame, daily_counts: DataFrame | None = None
) -> DataFrame:
    """Compute the monthly concentration of block production across clients.

    A client with more than two thirds of the blocks is a ``supermajority``: a bug in that client
    alone could finalise an invalid chain.
    """
    counts_with_month = (daily_counts or _count_daily_blocks(proposals)).withColumn(
        "month", truncate_to_month(F.col("day"))
    )
    return compute_concentration(
        counts_with_month, "month", "client", weight="blocks"
    ).select(
        "month",
        F.col("total").alias("blocks"),
        F.col("members").alias("clients"),
        F.col("top").alias("top_client"),
        "top_share",
        "concentration",
        (F.col("top_rows") * 3 > F.col("total") * 2).alias("supermajority"),
    )


def _count_daily_blocks(proposals: DataFrame) -> DataFrame:
    by_day_and_client = deduplicate_blocks(proposals).groupBy(
        slot_date(F.col("slot")).alias("day"), "client"
    )
    return by_day_and_client.agg(
        F.count("*").alias("blocks"), F.max("slot").alias("last_slot")
    )


def daily_blocks(proposals: DataFrame) -> DataFrame:
    """Compute the ``blocks`` count and ``last_slot`` per day and client, materialised for reuse."""
    return snapshot(_count_daily_blocks(proposals)).rows


def compute_rolling_share(
    proposals: DataFrame, daily_counts: DataFrame | None = None
) -> DataFrame:
    """Compute each client's trailing 30-day block count and share per day, through the last block's date."""
    daily_counts = daily_counts or daily_blocks(proposals)
    last_day = daily_counts.agg(slot_date(F.max("last_slot"))).scalar()
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(ROLLING_DAYS - 1)))
    return (
        daily_counts.withColumn("days_later", day_offsets)
        .groupBy(F.date_add("day", "days_later").alias("day"), "client")
        .agg(F.sum("blocks").alias("blocks_30d"))
        .filter(F.col("day") <= last_day)
        .withColumn(
            "share",
            F.col("blocks_30d") / F.sum("blocks_30d").over(Window.partitionBy("day")),
        )
    )


def share_trend(proposals: DataFrame, as_of: datetime) -> DataFrame:
    """Fit a least-squares line to each client's daily share and evaluate it at ``as_of`` and 30 days later.

    Every day with a block is an observation for every client. A day on which a client has no blocks
    contributes zero to its sums, so only the moments of the dates are computed across all clients.
    """
    x = F.datediff("day", F.lit(as_utc(as_of).date())).cast("long")
    days = (
        get_client_guesses(proposals)
        .select(slot_date(F.col("slot")).alias("day"))
        .distinct()
    )
    moments = days.agg(
        F.struct(
            F.count("*").alias("days"),
            F.avg(x).alias("mean"),
            F.var_pop(x).alias("variance"),
        )
    )

    y = F.col("blocks") / F.sum("blocks").over(Window.partitionBy("day"))
    shares = _count_daily_blocks(proposals).select("client", x.alias("x"), y.alias("y"))
    sums = shares.groupBy("client").agg(
        F.sum("y").alias("sum_y"), F.sum(F.col("x") * F.col("y")).alias("sum_xy")
    )

    n = F.col("x.days")
    mean_x = F.col("x.mean")
    mean_y = F.col("sum_y") / F.col("x.days")
    slope = F.try_divide(F.col("sum_xy") / n - mean_x * mean_y, F.col("x.variance"))
    return sums.withColumn("x", moments.scalar()).select(
        "client",
        n.alias("days"),
        slope.alias("slope_per_day"),
        (mean_y - slope * mean_x).alias("share_now"),
        (mean_y + slope * (FORECAST_DAYS - mean_x)).alias("share_in_30_days"),
    )


def count_monthly_switches(
    proposals: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Count blocks whose client differs from the validator's previous block, per month and client pair."""
    if history is None:
        candidates = deduplicate_blocks(proposals)
    else:
        # Only the first block of a streak can be a switch, and it switches from the previous streak's client.
        candidates = history.select(
            "validator_index", F.col("first_slot").alias("slot"), "client"
        )
    blocks = with_previous(candidates, ["validator_index"], "slot", "client")
    return (
        blocks.filter(F.col("previous") != F.col("client"))
        .groupBy(
            truncate_to_month(slot_date(F.col("slot"))).alias("month"),
            F.col("previous").alias("from_client"),
            F.col("client").alias("to_client"),
        )
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("validator_index").alias("validators"),
        )
    )


def build_client_history(proposals: DataFrame) -> DataFrame:
    """Collapse each validator's consecutive same-client blocks into streaks, each valid until the next starts."""
    return find_streaks(
        deduplicate_blocks(proposals), "validator_index", "slot", ["client"]
    ).select(
        "validator_index",
        F.col("first").alias("first_slot"),
        F.col("last").alias("last_slot"),
        F.col("next").alias("valid_until_slot"),
        "client",
        F.col("length").alias("blocks"),
    )
