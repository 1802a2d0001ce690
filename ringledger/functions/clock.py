"""Expressions for timestamps without a time zone (``timestamp_ntz``).

Nothing here depends on the session time zone. That rules out ``date_format``, ``date_trunc`` and
``timestampdiff``, which convert through it and so shift timestamps that fall in a daylight-saving gap.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.schema import UTC_OFFSET

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal, truncated to whole seconds."""
    return F.expr(f"INTERVAL '{int(duration.total_seconds())}' SECOND")


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss``, returning null for other formats and invalid timestamps."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Write a time as ``yyyy-MM-dd HH:mm:ss``, dropping fractions."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in the ISO format that ``parse_timestamp`` accepts."""
    return F.replace(format_timestamp(timestamp), F.lit(" "), F.lit("T"))


def format_utc_offset(utc_offset: timedelta = UTC_OFFSET) -> str:
    """Format a UTC offset, e.g. ``+05:30``."""
    hours, minutes = divmod(abs(utc_offset) // timedelta(minutes=1), 60)
    return f"{'-' if utc_offset < timedelta(0) else '+'}{hours:02d}:{minutes:02d}"


def to_local(timestamp: Column, utc_offset: timedelta = UTC_OFFSET) -> Column:
    """Convert a UTC timestamp to local time."""
    return timestamp + interval(utc_offset)


def local_date(timestamp: Column, utc_offset: timedelta = UTC_OFFSET) -> Column:
    """Return the local date of a UTC timestamp."""
    return to_local(timestamp, utc_offset).cast("date")


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return signed seconds from start to end as a decimal, to avoid floating-point error in sums."""
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return signed seconds from start to end as a double, including fractional seconds."""
    return exact_seconds_between(start, end).cast("double")


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period (tumbling window) that contains ``timestamp``."""
    seconds = (timestamp - F.expr(_ORIGIN)).cast("bigint")
    return F.floor(seconds / int(duration.total_seconds()))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given ``period_index``."""
    return F.expr(_ORIGIN) + interval(duration) * index


def floor_time(timestamp: Column, duration: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``duration``, such as an hour."""
    return period_start(period_index(timestamp, duration), duration)
