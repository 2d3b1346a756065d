"""Helpers for timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions for an ISO 8601 date and time of day. Year 0000 is rejected.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"

SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal. Any UTC offset is dropped, not applied."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a
    daylight-saving gap.
    """
    micros = F.pmod(F.unix_micros(timestamp.cast("timestamp")), 1_000_000)
    return F.when(micros == 0, timestamp).otherwise(
        F.timestamp_add("MICROSECOND", -micros, timestamp)
    )


def to_year_month(timestamp: Column | str) -> Column:
    """Return the year and month as a ``yyyymm`` integer."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded down; negative if ``end`` is earlier."""
    seconds = (end - start).cast("decimal(20,6)")
    return F.floor(F.floor(seconds) / SECONDS_PER_DAY).cast("long")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, appending six-digit microseconds if they are nonzero."""
    text = F.translate(timestamp.cast("string"), " ", "T")
    padded = F.rpad(text, len("yyyy-MM-ddTHH:mm:ss.ffffff"), "0")
    return F.when(text.contains("."), padded).otherwise(text)
