"""Validation and normalisation of the raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBLISHED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))


def duration_seconds(c: Column) -> Column:
    """Seconds of an all-digit duration, else null."""
    return F.when(is_digits(c), c.try_cast("bigint"))


def valid_date_prefix(c: Column) -> Column:
    """True when the text starts with a real calendar date written YYYY-MM-DD."""
    head = F.substring(c, 1, 10)
    parsed = F.try_to_date(head, "yyyy-MM-dd")
    return F.coalesce(c.rlike(DATE_PATTERN) & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == head), F.lit(False))


def valid_published(c: Column) -> Column:
    """True when the text is a UTC instant YYYY-MM-DDTHH:MM:SS[.f{1,6}]Z with a real date and time."""
    hour = F.substring(c, 12, 2).try_cast("int")
    minute = F.substring(c, 15, 2).try_cast("int")
    second = F.substring(c, 18, 2).try_cast("int")
    ok = c.rlike(PUBLISHED_PATTERN) & valid_date_prefix(c) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.coalesce(ok, F.lit(False))


def published_year(c: Column) -> Column:
    """The year of a text starting with a valid YYYY-MM-DD date, else null."""
    return F.when(valid_date_prefix(c), F.substring(c, 1, 4).try_cast("int"))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_tag(c: Column) -> Column:
    """Trimmed and lower-cased; inner spaces and accents are kept."""
    return F.lower(strip_space(c))


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def delay_seconds(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
