"""Conversions for slots, epochs, stake amounts and returns."""

import math
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakelens.functions.utc import MAX_UNIX_SECONDS, as_utc, unix_seconds_to_date

# Protocol constants of the chain.
GENESIS_UNIX_SECONDS = 1606824023
SECONDS_PER_SLOT = 12
SLOTS_PER_EPOCH = 32
DEPOSIT_CONTRACT_BLOCK = 11052984
ETH_PER_VALIDATOR = 32
GWEI_PER_ETH = 1_000_000_000

MONTHS_PER_YEAR = 12
RATIO_DECIMALS = 4

_STAKE_GWEI = ETH_PER_VALIDATOR * GWEI_PER_ETH
_MAX_SLOT = (MAX_UNIX_SECONDS - GENESIS_UNIX_SECONDS) // SECONDS_PER_SLOT


def slot_to_unix_seconds(slot: Column) -> Column:
    """Return a slot's start time in Unix seconds, or null if it is outside the timestamp range."""
    return F.when(
        slot.between(-_MAX_SLOT, _MAX_SLOT),
        slot.cast("long") * SECONDS_PER_SLOT + GENESIS_UNIX_SECONDS,
    )


def slot_time(slot: Column) -> Column:
    """Return the start timestamp of a slot."""
    return F.timestamp_seconds(slot_to_unix_seconds(slot))


def slot_date(slot: Column) -> Column:
    """Return the UTC date of a slot."""
    return unix_seconds_to_date(slot_to_unix_seconds(slot))


def first_slot_at_or_after(dt: datetime) -> int:
    """Return the first slot starting at or after ``dt``.

    A filter on the slot number is pushed down to the Parquet scan; one on the derived timestamp is not.
    """
    return math.ceil((as_utc(dt).timestamp() - GENESIS_UNIX_SECONDS) / SECONDS_PER_SLOT)


def epoch_to_slot(epoch: Column, last_epoch: int) -> Column:
    """Return an epoch's first slot, or null outside 0 to ``last_epoch`` to exclude "not set" sentinels."""
    return F.when(
        epoch.between(0, last_epoch), epoch.try_cast("long") * SLOTS_PER_EPOCH
    )


def gwei_to_eth(gwei: Column) -> Column:
    """Convert gwei to ETH without losing precision."""
    return (gwei.cast("decimal(28,0)") * F.lit(Decimal(1) / GWEI_PER_ETH)).cast(
        "decimal(38,9)"
    )


def annualise_return(monthly_gwei: Column) -> Column:
    """Compute the APR: twelve times a 31-day reward divided by one validator's stake, without compounding."""
    return monthly_gwei.cast("double") * MONTHS_PER_YEAR / _STAKE_GWEI


def displayed_return(monthly_gwei: Column) -> Column:
    """Compute :func:`annualise_return` to four decimals. Decimal arithmetic rounds ties away from zero."""
    apr = monthly_gwei.cast("decimal(20,0)") * F.lit(
        Decimal(MONTHS_PER_YEAR) / _STAKE_GWEI
    )
    return F.round(apr, RATIO_DECIMALS).cast("double")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two integers rounded to four decimals, or null if ``denominator`` is 0."""
    ratio = F.try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return F.round(ratio, RATIO_DECIMALS).cast("double")
