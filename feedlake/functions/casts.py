"""Numeric narrowing, rounding and timestamp parsing.

All parsing uses the ``try_`` forms, so malformed text gives null whether or not the
session runs in ANSI mode. Results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Local wall-clock text as the forecast feed writes it: ``yyyy-MM-ddTHH:mm``.
WALL_CLOCK_MINUTES = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def to_float(c: Column) -> Column:
    """Narrow to single precision (float32), as the cleaned tables store measures."""
    return c.try_cast("float")


def truncate_to_long(c: Column) -> Column:
    """Truncate toward zero to a 64-bit integer; out-of-range or malformed gives null.

    Text may have a fraction."""
    return F.coalesce(c.try_cast("long"), c.try_cast("decimal(38,18)").try_cast("long"))


def round_half_up(c: Column, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals, keeping the input type."""
    return F.round(c, scale)


#: ISO-8601 date and time, with or without seconds and zone.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"


def parse_instant(c: Column) -> Column:
    """Read ISO-8601 text (``2026-03-01T10:00:00.000Z``) as a timestamp.

    Text without a zone is in UTC. Anything but a full date and time gives null."""
    return F.when(c.rlike(ISO_INSTANT + _ZONE), c.try_cast("timestamp")).when(
        c.rlike(ISO_INSTANT + "$"), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def parse_utc_pattern(c: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Read zone-less text in ``pattern`` as a UTC instant; other text gives null.

    The zone is appended explicitly, so the result does not depend on the session
    time zone.
    """
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_wall_clock(c: Column, shape: str = WALL_CLOCK_MINUTES) -> Column:
    """Read local wall-clock text as ``TIMESTAMP_NTZ`` when it has the expected shape.

    Text of another shape, or an impossible date, gives null.
    """
    return F.when(c.rlike(shape), c.try_cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hours_since_day_start(ts: Column, day_text: Column) -> Column:
    """Hours (double) from midnight UTC of the ``yyyy-MM-dd`` text ``day_text`` to ``ts``."""
    day_start_s = F.unix_date(F.to_date(day_text)).cast("long") * 86400
    return (F.unix_micros(ts) - day_start_s * 1_000_000) / 3_600_000_000.0


def utc_hour_floor(ts: Column) -> Column:
    """The whole UTC hour at or before an instant."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3600)


def utc_hour_ceil(ts: Column) -> Column:
    """The whole UTC hour at or after an instant."""
    return F.timestamp_seconds(F.ceil(F.unix_micros(ts) / 3_600_000_000) * 3600)


def utc_text_instant(text: str) -> Column:
    """A literal instant from ``yyyy-MM-dd HH:mm:ss`` text read in UTC."""
    return F.to_timestamp(F.lit(text + " +0000"), "yyyy-MM-dd HH:mm:ss Z")


def wall_clock_seconds(ntz: Column) -> Column:
    """Seconds from 1970-01-01 00:00 to a wall-clock ``TIMESTAMP_NTZ`` value, read as
    if it were UTC, so no session time zone (or its daylight saving) is involved."""
    utc = F.make_timestamp(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
                           F.second(ntz), F.lit("UTC"))
    return F.unix_seconds(utc)
