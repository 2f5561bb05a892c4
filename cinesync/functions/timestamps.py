"""Exact, zone-explicit parsing of dump text and conversion to and from epoch seconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: 'YYYY-MM-DD HH:MM:SS', an optional '.' with 1 to 6 digits,
# then an optional '+00' zone. Anything else, including empty text, a line break at the end
# or second 60, is not a timestamp.
TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)(?:\.(\d{1,6}))?(?:\+00)?\z"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
RATING_TEXT = r"^-?\d+(?:\.\d+)?\z"

FIRST_RUN_MARK = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


def as_utc(value: dt.datetime | None) -> dt.datetime | None:
    """A driver-side timestamp as an aware UTC datetime (naive values are local time,
    as PySpark returns them)."""
    if value is None:
        return None
    return value.astimezone(dt.timezone.utc)


def utc(value: str | dt.datetime) -> Column:
    """A timestamp literal in UTC, whatever the session time zone."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.concat(F.lit(str(value)), F.lit("+00:00")), "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")


def parse_timestamp(text: Column) -> Column:
    """UTC timestamp of a dump text with exact microseconds, or null when it does not parse."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIMESTAMP_TEXT, i)

    fraction = F.rpad(part(7), 6, "0")
    seconds = F.concat(part(6), F.lit("."), fraction).cast("decimal(8,6)")
    built = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds, F.lit("UTC"),
    )
    return F.when(text.rlike(TIMESTAMP_TEXT), built)


def parse_date(text: Column) -> Column:
    """A 'YYYY-MM-DD' date, or null for any other text or an impossible day."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def parse_rating(text: Column) -> Column:
    """A decimal number with '.' as separator, or null ('7,3' and 'n/a' do not parse)."""
    return F.when(text.rlike(RATING_TEXT), text.try_cast("double"))


def to_epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 UTC, with the microseconds as fraction."""
    return (F.unix_micros(ts.cast("timestamp")) / F.lit(1_000_000)).cast("double")


def from_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds back to a timestamp, rounded to the nearest microsecond."""
    return F.timestamp_micros(F.round(seconds * F.lit(1_000_000)).cast("long"))
