"""The rating time as it travels in JSON: ``dd-MM-yyyy hh:mm:ss``, UTC.

The producer writes a 12-hour clock without an AM/PM marker and drops the
fraction of the second, so afternoon times read back twelve hours early.
The reader accepts one or two digits per field, reads hour 12 as 0 and any
other hour from 0 to 23 as written, and rejects impossible dates.

Both directions use epoch arithmetic rather than ``date_format`` or
``to_timestamp`` so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form accepted for the ``time`` field: day-month-year hour:minute:second.
WIRE_TIME_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"


def wire_time_parts(text: Column) -> Column:
    """The six numbers of a wire text; null when it does not match the pattern."""
    return F.when(text.rlike(WIRE_TIME_PATTERN), F.split(text, "[- :]").try_cast("array<int>"))


def wire_time_of(parts: Column) -> Column:
    """The timestamp of ``wire_time_parts``; null when they name no real instant.

    ``parts`` is used many times, so over many rows it should be a column of
    an earlier projection: then each text is split once.
    """
    day, month, year, hour, minute, second = [parts[i] for i in range(6)]
    hour24 = F.when(hour == 12, F.lit(0)).otherwise(hour)
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(in_range, F.try_make_timestamp(year, month, day, hour24, minute, second, F.lit("UTC")))


def parse_wire_time(text: Column) -> Column:
    """Parse wire text to a timestamp; null when it names no real instant."""
    return wire_time_of(wire_time_parts(text))


def epoch_millis_to_timestamp(millis: Column) -> Column:
    return F.timestamp_millis(millis.cast("bigint"))


def format_wire_time(ts: Column) -> Column:
    """Format a timestamp as ``dd-MM-yyyy hh:mm:ss`` in UTC, 12-hour clock."""
    secs = F.unix_seconds(ts)
    days = F.floor(secs / 86400)
    of_day = secs - days * 86400
    hour = F.floor(of_day / 3600).cast("int")
    minute = F.floor((of_day % 3600) / 60).cast("int")
    second = (of_day % 60).cast("int")
    hour12 = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    date_text = F.date_format(F.date_from_unix_date(days.cast("int")), "dd-MM-yyyy")
    return F.when(ts.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d", date_text, hour12, minute, second))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
