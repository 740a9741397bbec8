"""UTC date and timestamp helpers.

All calculations are epoch-based, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_YEAR_MONTH_DAY = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_instant(day: Column | str, hour: Column | int = 0) -> Column:
    """Build a timestamp from a UTC date and hour, defaulting to midnight."""
    midnight = unix_date(day).cast("long") * SECONDS_PER_DAY
    return timestamp_seconds(midnight + hour * SECONDS_PER_HOUR)


def epoch_hour(instant: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(instant) / SECONDS_PER_HOUR)


def hour_end(instant: Column | str) -> Column:
    """Return the exclusive end of the UTC hour containing a timestamp."""
    return timestamp_seconds((epoch_hour(instant) + 1) * SECONDS_PER_HOUR)


def add_hours(instant: Column, hours: Column) -> Column:
    """Add elapsed hours to a timestamp."""
    micros = hours.cast("long") * SECONDS_PER_HOUR * 1_000_000
    return timestamp_micros(unix_micros(instant) + micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    micros = unix_micros(end) - unix_micros(start)
    return unix_seconds(timestamp_micros(micros))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def parse_day(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date with optional month and day zero padding. Return null for any other input."""
    return when(text.rlike(_YEAR_MONTH_DAY), text.try_cast("date"))


def compact_date(day: Column) -> Column:
    """Format a date as ``YYYYMMDD`` for history feed requests."""
    return replace(day.cast("string"), lit("-"), lit(""))


def utc_stamp(instant: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS`` in UTC, truncating fractional seconds."""
    second_of_day = pmod(unix_seconds(instant), lit(SECONDS_PER_DAY))
    return format_string(
        "%sT%02d:%02d:%02d",
        utc_date(instant).cast("string"),
        floor(second_of_day / SECONDS_PER_HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
