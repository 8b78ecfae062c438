"""Column expressions. Each returns a ``Column`` built from Spark's own functions,
so it runs inside whole-stage code generation."""

from feedlake.functions.arrays import first_element, join_list, normalised_elements
from feedlake.functions.casts import (
    parse_instant,
    parse_utc_pattern,
    parse_wall_clock,
    round_half_up,
    to_float,
    truncate_to_long,
    utc_date,
    utc_hours_since_day_start,
)
from feedlake.functions.geo import haversine_km
from feedlake.functions.json import json_kind, payload_status
from feedlake.functions.labels import WEATHER_LABELS, decode, weather_label
from feedlake.functions.timezones import wall_clock_kind, wall_clock_to_utc

__all__ = [
    "WEATHER_LABELS",
    "decode",
    "first_element",
    "haversine_km",
    "join_list",
    "json_kind",
    "normalised_elements",
    "parse_instant",
    "parse_utc_pattern",
    "parse_wall_clock",
    "payload_status",
    "round_half_up",
    "to_float",
    "truncate_to_long",
    "utc_date",
    "utc_hours_since_day_start",
    "wall_clock_kind",
    "wall_clock_to_utc",
    "weather_label",
]
