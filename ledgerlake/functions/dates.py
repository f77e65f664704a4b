"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def days_between_utc(start_date: Column, ts: Column) -> Column:
    """Whole days from ``start_date`` to the UTC calendar date of ``ts``."""
    return F.datediff(utc_date(ts), start_date)


def to_epoch_micros(value: dt.datetime) -> int:
    """Microseconds since the epoch; a naive datetime is taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def timestamp_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an instant (naive datetimes are UTC)."""
    return F.timestamp_micros(F.lit(to_epoch_micros(value)))


def whole_seconds_between(earlier: Column, later: Column) -> Column:
    """``later - earlier`` in whole seconds, truncated toward zero (bigint).

    The microsecond difference is divided as a decimal, which is exact, and the
    cast to bigint truncates toward zero.
    """
    diff = (F.unix_micros(later) - F.unix_micros(earlier)).cast("decimal(20,0)")
    return (diff / F.lit(MICROS_PER_SECOND)).cast("bigint")
