"""Approximate aggregations using bounded-size sketches, which need one pass and minimal shuffling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.chain import slot_date
from stakelens.functions.utc import format_month
from stakelens.staging.blocks import get_client_guesses

# A HyperLogLog sketch of 2**14 registers takes 16 KB and has a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14
ALL_TIME_PERIOD = "all"

REWARD_COLUMNS = {1: "performance1d", 7: "performance7d", 31: "performance31d"}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of all rows.
MAX_TRACKED_DEPOSITORS = 10_000
COUNT_ERROR_SHARE = 3.5 / MAX_TRACKED_DEPOSITORS
HEAVY_HITTER_SHARE = 0.005


def build_daily_proposer_sketches(proposals: DataFrame) -> DataFrame:
    """Build an exact ``proposals`` count and a mergeable HLL sketch of proposers per day and client."""
    daily_groups = get_client_guesses(proposals).groupBy(
        slot_date(F.col("slot")).alias("day"), "client"
    )
    sketch = F.hll_sketch_agg("validator_index", SKETCH_LOG_REGISTERS)
    return daily_groups.agg(F.count("*").alias("proposals"), sketch.alias("proposers"))


def estimate_active_proposers(sketches: DataFrame) -> DataFrame:
    """Count proposals and estimate distinct proposers per client, by month and for all time.

    Reads only the output of :func:`build_daily_proposer_sketches`. Late-arriving blocks can produce
    multiple sketches for the same day.
    """
    periods = sketches.withColumn(
        "period", F.explode(F.array(format_month(F.col("day")), F.lit(ALL_TIME_PERIOD)))
    )
    return periods.groupBy("period", F.col("client").alias("predicted_client")).agg(
        F.sum("proposals").alias("proposals"),
        F.hll_sketch_estimate(F.hll_union_agg("proposers")).alias("proposers"),
    )


def estimate_reward_percentiles(performance: DataFrame) -> DataFrame:
    """Estimate reward percentiles 1 to 99 for each reward window (``days``)."""
    fractions = F.expr(
        f"array({', '.join(f'{percent / 100}D' for percent in range(1, 100))})"
    )
    summaries = [
        F.struct(
            F.lit(days).alias("days"),
            F.count(column).alias("observations"),
            F.percentile_approx(column, fractions, PERCENTILE_ACCURACY).alias(
                "rewards"
            ),
        )
        for days, column in REWARD_COLUMNS.items()
    ]
    return (
        performance.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "days", "observations", F.posexplode("rewards").alias("index", "reward")
        )
        .select(
            "days", (F.col("index") + 1).alias("percentile"), "observations", "reward"
        )
    )


def find_frequent_depositors(
    deposits: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find depositors with more than ``min_share`` of the normalised deposits and estimate their counts.

    The threshold is lowered by the sketch's error bound to avoid false negatives, so depositors
    just below it may also be returned.
    """
    if min_share <= 2 * COUNT_ERROR_SHARE:
        raise ValueError(
            f"The sketch resolves only shares above {2 * COUNT_ERROR_SHARE}"
        )
    max_candidates = int(1 / (min_share - 2 * COUNT_ERROR_SHARE)) + 1
    top_depositors = F.call_function(
        "approx_top_k",
        F.col("depositor"),
        F.lit(max_candidates),
        F.lit(MAX_TRACKED_DEPOSITORS),
    )
    return (
        deposits.filter(F.col("depositor").isNotNull())
        .agg(top_depositors.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent").alias("depositor", "estimated_rows"), "total_rows")
        .filter(
            F.col("estimated_rows")
            >= F.col("total_rows") * (min_share - COUNT_ERROR_SHARE)
        )
    )
