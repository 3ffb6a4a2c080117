"""Epoch seconds, calendar dates and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400

# Inclusive bounds, in epoch seconds, of the years 1 to 9999.
_MIN_EPOCH = -62_135_596_800
_MAX_EPOCH = 253_402_300_799


def from_epoch(seconds: Column) -> Column:
    """Convert integer or fractional epoch seconds to a microsecond-precision timestamp; null if out of range."""
    micros = F.round(seconds * F.lit(1_000_000).cast("bigint")).cast("bigint")
    return F.when(seconds.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_micros(micros))


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``period_seconds``, such as the start of the UTC hour."""
    return F.try_subtract(seconds, F.pmod(seconds, F.lit(period_seconds)))


def _epoch_day(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(_epoch_day(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def zone_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the calendar date of a timestamp in the given time zone."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of UTC calendar days from ``start`` to ``end``, ignoring the time of day."""
    return _epoch_day(end) - _epoch_day(start)


def months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def date_in_file_name(path: Column | str) -> Column:
    """Parse the first ``yyyy_MM_dd`` in the path's file name as a date; null if missing or invalid."""
    matches = F.regexp_extract_all(
        F.substring_index(path, "/", -1), F.lit("([0-9]{4}_[0-9]{2}_[0-9]{2})")
    )
    date_str = F.get(matches, 0)
    return F.when(
        ~date_str.startswith("0000"), F.translate(date_str, "_", "-").try_cast("date")
    )
