"""Dates and times in UTC, whatever time zone the session or the machine is set to."""

import calendar
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The clock of the named queries, fixed so that their results can be reproduced.
DEFAULT_AS_OF = datetime(2022, 11, 15, tzinfo=timezone.utc)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# A timestamp holds 64 bits of microseconds.
MAX_UNIX_SECONDS = (2**63 - 1) // 1_000_000


def as_utc(moment: datetime) -> datetime:
    """The same instant in UTC; a naive value is taken to be UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def subtract_months(moment: datetime, months: int) -> datetime:
    """Step back whole calendar months, keeping the time and, where the month has it, the day."""
    moment = as_utc(moment)
    year, month_index = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return moment.replace(
        year=year, month=month_index + 1, day=min(moment.day, last_day)
    )


def start_of_month(moment: datetime) -> datetime:
    """Midnight on the first day of the moment's UTC month."""
    return as_utc(moment).replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def load_timestamp(as_of: datetime) -> Column:
    """The ``last_updated`` column that loads and dashboard tables carry."""
    return F.lit(as_utc(as_of)).alias("last_updated")


def timestamp_literal(micros: int) -> Column:
    """A timestamp literal. Times travel through Python as epoch microseconds, which have no zone."""
    return F.timestamp_micros(F.lit(micros))


def unix_seconds_to_date(seconds: Column) -> Column:
    """The UTC date of an epoch second."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def to_utc_date(time: Column) -> Column:
    """The UTC date of a timestamp."""
    return unix_seconds_to_date(F.unix_seconds(time))


def truncate_to_month(day: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(day, "month")


def truncate_to_week(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.trunc(day, "week")


def format_month(day: Column) -> Column:
    """A date's month as ``yyyy-MM-01``."""
    return truncate_to_month(day).cast("string")


def second_to_text(seconds: Column) -> Column:
    """An epoch second as ``yyyy-MM-dd HH:mm:ss``; null if no timestamp can hold it."""
    zoneless = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.when(
        seconds.between(-MAX_UNIX_SECONDS, MAX_UNIX_SECONDS), zoneless.cast("string")
    )


def text_to_second(text: Column) -> Column:
    """The inverse of :func:`second_to_text`; null if the text is no time."""
    return F.unix_seconds(F.concat(text, F.lit("Z")).try_cast("timestamp"))
