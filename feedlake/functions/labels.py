"""Code-to-label decoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather interpretation codes of the forecast feed and their labels; any other
# code, or none, is labelled "Unknown".
WEATHER_LABELS: dict[str, tuple[int, ...]] = {
    "Clear sky": (0,),
    "Mainly clear": (1,),
    "Partly cloudy": (2,),
    "Overcast": (3,),
    "Fog": (45, 48),
    "Drizzle": (51, 53, 55),
    "Rain": (61, 63, 65),
    "Snow": (71, 73, 75),
    "Showers": (80, 81, 82),
    "Thunderstorm": (95,),
}
WEATHER_DEFAULT_LABEL = "Unknown"


def decode(c: Column, labels: Mapping[str, Sequence[int]], default: str) -> Column:
    """Map codes (or code sets) to labels, with ``default`` for others and null."""
    expr = None
    for label, codes in labels.items():
        cond = c == codes[0] if len(codes) == 1 else c.isin(*codes)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def weather_label(code: Column) -> Column:
    """The weather description of a forecast feed code."""
    return decode(code, WEATHER_LABELS, WEATHER_DEFAULT_LABEL)
