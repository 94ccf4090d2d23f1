"""Column functions for the time values found in the feeds.

Every function here gives the same answer whatever the session time zone is:
text without an offset is read as UTC, and calendar dates are UTC dates
computed from epoch arithmetic rather than from the session zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a time in the feeds: date, space or 'T', time, optional
# fraction, optional 'Z' or +HH:MM/-HH:MM offset.
FEED_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86_400_000_000


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_feed_time(text: Column | str) -> Column:
    """Instant named by a feed time text, or NULL.

    ``2020-01-11 05:35:21``, ``2021-08-01T10:40:04.937Z`` and
    ``2022-03-17 21:15:54+05:00`` are read; text without an offset is UTC.
    Junk (``not a date``, ``DD/MM/YYYY HH:MM``), impossible dates
    (``0000-00-00 00:00:00``), empty text and NULL give NULL, never an error.
    """
    text = _as_column(text)
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(FEED_TIME_PATTERN), zoned.try_cast("timestamp"))


def _in_calendar(seconds: Column) -> Column:
    """``seconds`` if they name a time in the years 1 to 9999, else NULL."""
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds)


def epoch_seconds_to_timestamp(seconds: Column | str) -> Column:
    """The instant that many seconds after 1970-01-01 00:00:00 UTC, NULL outside years 1 to 9999."""
    return F.timestamp_seconds(_in_calendar(_as_column(seconds)))


def epoch_seconds_to_utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds (dates before 1970 included), NULL outside years 1 to 9999."""
    seconds = _in_calendar(_as_column(seconds)).cast("bigint")
    days = (seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_as_column(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def month_of_year(ts: Column | str) -> Column:
    """Month of year, 1 to 12, of a timestamp in UTC; NULL for NULL."""
    return F.month(utc_date(ts))


def calendar_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp (year and month)."""
    return F.trunc(utc_date(ts), "month")


def to_utc_datetime(value: datetime | str | None) -> datetime:
    """A timezone-aware UTC datetime for an ``as_of`` argument.

    ``None`` means now. Text is read as ``YYYY-MM-DD HH:MM:SS`` in UTC unless
    it carries an offset; naive datetimes are taken as UTC.
    """
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def timestamp_literal(value: datetime | str | None) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    instant = to_utc_datetime(value)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (instant - epoch) // _ONE_MICRO
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: datetime | str | None) -> Column:
    """The UTC calendar date of an instant, as a date literal."""
    return F.lit(to_utc_datetime(value).date())


def days_between(start_date: Column, end_date: Column) -> Column:
    """Calendar days from ``start_date`` to ``end_date`` (boundaries crossed)."""
    return F.datediff(end_date, start_date)


_ONE_MICRO = datetime(1970, 1, 1, 0, 0, 0, 1, tzinfo=timezone.utc) - datetime(
    1970, 1, 1, tzinfo=timezone.utc
)
