"""Timestamp expressions that are independent of the session time zone.

Columns named ``*_utc`` are ``TIMESTAMP_NTZ`` values in UTC. Spark's ``date_trunc``,
``timestamp_diff`` and ``date_format`` convert such values through the session time zone, which shifts
times that fall in a daylight saving gap, so these expressions use interval arithmetic instead.
Naive ``datetime`` arguments are interpreted as UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    expr,
    floor,
    hour,
    lit,
    minute,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1)
# The last second of 2099. Larger values indicate the wrong unit, such as milliseconds.
MAX_EPOCH_SECONDS = 4_102_444_799

_DATETIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d"
_UTC_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"Z\z"
_ISO_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current UTC time, truncated to the second."""
    return to_naive_utc(datetime.now(timezone.utc)).replace(microsecond=0)


def floor_datetime(dt: datetime, seconds: int) -> datetime:
    """Round a datetime down to an epoch-aligned multiple of ``seconds``."""
    dt = to_naive_utc(dt)
    return dt - (dt - EPOCH) % timedelta(seconds=seconds)


def utc_lit(dt: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat()}'")


def timestamp_lit(dt: datetime) -> Column:
    """Return a ``TIMESTAMP_LTZ`` literal."""
    return expr(f"TIMESTAMP_LTZ '{to_naive_utc(dt).isoformat()}Z'")


def get_evaluation_time(now: datetime | None) -> Column:
    """Return ``now`` truncated to the second, defaulting to the query execution time."""
    if now is None:
        return epoch_to_utc(unix_seconds(current_timestamp()))
    return utc_lit(floor_datetime(now, 1))


def add_seconds(utc: Column | str, seconds: Column | int) -> Column:
    """Add a signed number of seconds to a UTC timestamp."""
    return timestamp_add("SECOND", lit(seconds), utc)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole seconds for two UTC timestamps."""
    return (_to_column(end) - _to_column(start)).cast("long")


def epoch_to_utc(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return add_seconds(utc_lit(EPOCH), seconds)


def utc_to_epoch(utc: Column | str) -> Column:
    """Convert a UTC timestamp to whole epoch seconds."""
    return seconds_between(utc_lit(EPOCH), utc)


def timestamp_to_utc(timestamp: Column | str) -> Column:
    """Convert a ``TIMESTAMP_LTZ`` to a UTC timestamp, preserving fractional seconds."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), utc_lit(EPOCH))


def utc_to_timestamp(utc: Column | str) -> Column:
    """Convert a whole-second UTC timestamp to a ``TIMESTAMP_LTZ``."""
    return timestamp_seconds(utc_to_epoch(utc))


def floor_timestamp(utc: Column | str, seconds: int) -> Column:
    """Round a UTC timestamp down to an epoch-aligned multiple of ``seconds``."""
    return epoch_to_utc(floor(utc_to_epoch(utc) / seconds) * seconds)


def date_of(utc: Column | str) -> Column:
    """Return the date of a UTC timestamp."""
    return _to_column(utc).cast("date")


def minute_of_day(utc: Column | str) -> Column:
    """Return the minutes since UTC midnight, from 0 to 1439."""
    return hour(utc) * 60 + minute(utc)


def format_utc_timestamp(utc: Column | str) -> Column:
    """Format a whole-second UTC timestamp in the collectors' format: ``2026-03-07T04:10:01Z``."""
    return concat(replace(_to_column(utc).cast("string"), lit(" "), lit("T")), lit("Z"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string with an explicit offset to UTC, truncated to the second; null if invalid.

    The patterns reject looser formats that a cast would accept; the casts reject invalid dates.
    Nearly all inputs are already UTC, and skipping their time zone lookup saves a third of the cost.
    """
    parsed_ntz = substring(text, 1, len("YYYY-MM-DDTHH:MM:SS")).try_cast(
        "timestamp_ntz"
    )
    parsed_ltz = text.try_cast("timestamp_ltz")
    # An offset can push a sentinel date past either end of the supported datetime range.
    in_range = parsed_ltz.between(
        timestamp_lit(datetime.min), timestamp_lit(datetime.max)
    )
    converted = epoch_to_utc(unix_seconds(when(in_range, parsed_ltz)))
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), parsed_ntz).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), converted
    )


def parse_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp; null outside 1970 to 2099. Other units are not rescaled."""
    return epoch_to_utc(when(seconds.between(0, MAX_EPOCH_SECONDS), seconds))


def parse_epoch_string(text: Column) -> Column:
    """Like :func:`parse_epoch_seconds`, but for strings, which must contain only digits."""
    return parse_epoch_seconds(when(text.rlike(r"\A\d+\z"), text).try_cast("long"))
