"""Calendar and time-of-day expressions (session time zone UTC)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours counted as late night: 0 to 6 inclusive, so 06:59 is night and 07:00 is not.
LATE_NIGHT_HOURS = (0, 6)
# Weekday numbers (Monday 0) that make up the weekend.
WEEKEND_DAYS = (5, 6)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def event_micros(ts: str = "timestamp") -> Column:
    """Event time as integer microseconds since the epoch."""
    return F.unix_micros(F.col(ts))


def hour_of_day(ts: str = "timestamp") -> Column:
    return F.hour(F.col(ts))


def day_of_week(ts: str = "timestamp") -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(F.col(ts))


def is_late_night(ts: str = "timestamp") -> Column:
    lo, hi = LATE_NIGHT_HOURS
    return F.hour(F.col(ts)).between(lo, hi).cast("int")


def is_weekend(ts: str = "timestamp") -> Column:
    return F.weekday(F.col(ts)).isin(*WEEKEND_DAYS).cast("int")


def hour_angle(ts: str = "timestamp") -> Column:
    return F.hour(F.col(ts)) * F.lit(2 * math.pi / 24)


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half-even to ``places``; NULL when den is 0.

    Scaling before rounding keeps ratios of integer counts exact at halves.
    """
    scale = 10**places
    return F.bround(F.try_divide(num * F.lit(scale), den), 0) / F.lit(scale)


def round_half_even(value: Column, places: int) -> Column:
    """Round half-even to ``places`` by scaling, the same way SQL engines agree on."""
    scale = 10**places
    return F.bround(value * F.lit(scale), 0) / F.lit(scale)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days elapsed between two times, truncated (23:00 to 01:00 is 0)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400 * MICROS_PER_SECOND)).cast("bigint")


# Amounts are summed as decimals so that means and totals round exactly.
EXACT_AMOUNT = "decimal(38,10)"


def exact_mean(value: str, places: int) -> Column:
    """Mean of a double column computed in decimal, rounded half-even to ``places``."""
    return F.bround(F.avg(F.col(value).cast(EXACT_AMOUNT)), places).cast("double")


def exact_sum(value: str, places: int) -> Column:
    """Sum of a double column computed in decimal, rounded half-even to ``places``."""
    return F.bround(F.sum(F.col(value).cast(EXACT_AMOUNT)), places).cast("double")
