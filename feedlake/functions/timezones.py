"""Wall-clock times under IANA time-zone rules.

Spark's ``convert_timezone`` follows java.time: a wall-clock time skipped by a
forward change resolves to the instant one gap later, and a time that occurs twice
resolves to the earlier instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.casts import wall_clock_seconds

#: Longest span over which two offset changes are looked for, in hours.
_TRANSITION_WINDOW_HOURS = 6


def _local(utc_wall: Column, tz: Column) -> Column:
    return F.convert_timezone(F.lit("UTC"), tz, utc_wall)


def wall_clock_to_utc(wall: Column, tz: Column) -> Column:
    """The instant (TIMESTAMP) at which clocks in ``tz`` show the wall time ``wall``
    (TIMESTAMP_NTZ). Skipped times move later by the gap; repeated times take the
    earlier instant."""
    utc_wall = F.convert_timezone(tz, F.lit("UTC"), wall)
    return F.make_timestamp(
        F.year(utc_wall), F.month(utc_wall), F.dayofmonth(utc_wall), F.hour(utc_wall),
        F.minute(utc_wall), F.second(utc_wall), F.lit("UTC"),
    )


def wall_clock_kind(wall: Column, tz: Column) -> Column:
    """``gap`` when ``wall`` does not exist in ``tz``, ``overlap`` when it exists
    twice, else null."""
    first = F.convert_timezone(tz, F.lit("UTC"), wall)
    round_trip = _local(first, tz)
    offset_s = wall_clock_seconds(round_trip) - wall_clock_seconds(first)
    later = first + F.expr(f"INTERVAL {_TRANSITION_WINDOW_HOURS} HOURS")
    later_offset_s = wall_clock_seconds(_local(later, tz)) - wall_clock_seconds(later)
    second = first + F.make_dt_interval(secs=(offset_s - later_offset_s).cast("decimal(18,6)"))
    return (
        F.when(round_trip != wall, F.lit("gap"))
        .when((later_offset_s < offset_s) & (_local(second, tz) == wall), F.lit("overlap"))
    )
