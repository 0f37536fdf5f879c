"""Validator set growth metrics. Deposits must already be normalised."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.chain import (
    ETH_PER_VALIDATOR,
    SLOTS_PER_EPOCH,
    epoch_to_slot,
    first_slot_at_or_after,
    slot_date,
    slot_to_unix_seconds,
)
from stakelens.functions.utc import to_utc_date, truncate_to_month, truncate_to_week
from stakelens.operators.quantiles import summarize_distribution
from stakelens.operators.ranking import global_time_window

# Activation epochs above this are sentinel values, not real epochs.
MAX_VALID_EPOCH = 1_000_000

DAYS_PER_WEEK = 7


def _explode_date_range(start_date: Column, end_date: Column, step_days: int) -> Column:
    days = F.sequence(F.unix_date(start_date), F.unix_date(end_date), F.lit(step_days))
    return F.explode(F.transform(days, F.date_from_unix_date))


def compute_daily_validator_counts(
    validator_info: DataFrame, as_of: datetime
) -> DataFrame:
    """Count activations, exits and active validators for every day from genesis until ``as_of``."""
    last_slot = first_slot_at_or_after(as_of) - 1

    def earliest_date(epoch_col: str) -> Column:
        return slot_date(
            F.min(epoch_to_slot(F.col(epoch_col), last_slot // SLOTS_PER_EPOCH))
        )

    def make_event(day: Column, activated: int = 0, exited: int = 0) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(activated).alias("activated"),
            F.lit(exited).alias("exited"),
        )

    validators = (
        validator_info.filter(F.col("validatorindex").isNotNull())
        .groupBy("validatorindex")
        .agg(
            earliest_date("activationepoch").alias("activation"),
            earliest_date("exitepoch").alias("exit"),
        )
        .filter(F.col("activation").isNotNull())
    )
    exit_day = F.when(F.col("exit").isNotNull(), F.greatest("exit", "activation"))
    events = validators.select(
        F.inline(
            F.array(
                make_event(F.col("activation"), activated=1),
                make_event(exit_day, exited=1),
            )
        )
    )
    all_dates = _explode_date_range(
        slot_date(F.lit(0)), slot_date(F.lit(max(last_slot, 0))), step_days=1
    )
    date_spine = validator_info.sparkSession.range(1, numPartitions=1).select(
        all_dates, F.lit(0), F.lit(0)
    )
    return (
        events.filter(F.col("day").isNotNull())
        .union(date_spine)
        .groupBy("day")
        .agg(F.sum("activated").alias("activated"), F.sum("exited").alias("exited"))
        .withColumn(
            "active",
            F.sum(F.col("activated") - F.col("exited")).over(global_time_window("day")),
        )
        .withColumn("eth_staked", F.col("active") * ETH_PER_VALIDATOR)
    )


def compute_activation_wait_times(
    deposits: DataFrame, validator_info: DataFrame
) -> DataFrame:
    """Compute funded and activated key counts and activation wait times, by month of first deposit."""
    first_deposits = (
        deposits.filter(
            F.col("validator").isNotNull() & F.col("block_time").isNotNull()
        )
        .groupBy(F.col("validator").alias("pubkey"))
        .agg(F.min("block_time").alias("funded_at"))
    )
    activation_time = slot_to_unix_seconds(
        F.min(epoch_to_slot(F.col("activationepoch"), MAX_VALID_EPOCH))
    )
    activations = validator_info.groupBy("pubkey").agg(
        activation_time.alias("activation_second")
    )
    wait_times = first_deposits.join(activations, "pubkey", "left").select(
        truncate_to_month(to_utc_date(F.col("funded_at"))).alias("month"),
        (F.col("activation_second") - F.unix_seconds("funded_at")).alias("wait"),
    )
    return summarize_distribution(
        wait_times, "month", "wait", {"median_wait_seconds": Fraction(1, 2)}
    ).select(
        "month",
        F.col("rows").alias("funded"),
        F.col("observed").alias("activated"),
        "median_wait_seconds",
        F.col("max").alias("max_wait_seconds"),
    )


def count_weekly_signups(deposits: DataFrame) -> DataFrame:
    """Count validator keys and depositors by the week of their first deposit, with running totals.

    Every week from the first deposit to the last has a row, including weeks with no signups.
    """
    count_cols = {"validator": "validators", "depositor": "depositors"}
    unpivoted = deposits.filter(F.col("block_time").isNotNull()).unpivot(
        "block_time", list(count_cols), "kind", "id"
    )
    activity_ranges = unpivoted.groupBy("kind", "id").agg(
        F.min("block_time").alias("first"), F.max("block_time").alias("last")
    )
    weekly_counts = activity_ranges.groupBy(
        truncate_to_week(to_utc_date(F.col("first"))).alias("signup_week")
    ).agg(
        to_utc_date(F.max("last")).alias("last_day"),
        *[
            F.count(F.when(F.col("kind") == kind, F.col("id"))).alias(name)
            for kind, name in count_cols.items()
        ],
    )

    week_window = global_time_window("signup_week")
    last_day = F.max("last_day").over(
        week_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_totals = weekly_counts.withColumns(
        {
            "until": F.coalesce(F.lead("signup_week").over(week_window) - 1, last_day),
            **{
                f"total_{name}": F.sum(name).over(week_window)
                for name in count_cols.values()
            },
        }
    )
    gap_filled = running_totals.withColumn(
        "week", _explode_date_range(F.col("signup_week"), F.col("until"), DAYS_PER_WEEK)
    )
    has_signups = F.col("week") == F.col("signup_week")
    return gap_filled.select(
        "week",
        *[
            F.when(has_signups, F.col(name)).otherwise(0).alias(f"new_{name}")
            for name in count_cols.values()
        ],
        *[f"total_{name}" for name in count_cols.values()],
    )
