"""The hourly weather map against looking at every place for every hour."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from table_checks import data_dir
from feedlake.plans import weather, weather_map
from feedlake.sources.tables import read_raw


def distance_km(a, b):
    la, lo, lb, lp = map(math.radians, (a["latitude"], a["longitude"], b["latitude"], b["longitude"]))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def test_map_equals_looking_at_every_place(spark):
    src = data_dir("sf0.001")
    got = {(r["city"], r["hour_utc"].replace(tzinfo=timezone.utc)): tuple(r)[2:] for r in weather_map.weather_map_hourly(spark, src).collect()}
    places = {r["city"]: r for r in read_raw(spark, src, "locations").where("active").collect()}
    instant = {(r["timezone"], r["forecast_hour"]): r["forecast_utc"] for r in weather.forecast_hour_utc(spark, src).collect()}
    own = defaultdict(dict)
    for r in sorted(weather.latest_forecast(weather.cleaned_hours(spark, src)).collect(), key=lambda r: r["forecast_hour"]):
        if r["city"] in places:
            utc = instant.get((places[r["city"]]["timezone"], r["forecast_hour"]))
            if utc is not None:
                own[utc.replace(minute=0, second=0, tzinfo=timezone.utc)][r["city"]] = r["temp_c"]
    near = {a: {b: d for b in places if a != b and (d := distance_km(places[a], places[b])) <= 1500} for a in places}
    hours = [datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(hours=h) for h in range(60 * 24)]
    assert len(got) == len(places) * len(hours)
    origins = set()
    for hour in hours:
        for city in places:
            temp, origin, counted = got[city, hour]
            others = {d: [own[hour][b] for b, e in near[city].items() if e == d and b in own[hour]] for d in {near[city][b] for b in own[hour] if b in near[city]}}
            if city in own[hour]:
                want = own[hour][city], "forecast", 0
            elif 0 in others:
                want = sum(others[0]) / len(others[0]), "nearby", len(others[0])
            elif others:
                total = sum(len(t) / d ** 2 for d, t in others.items())
                want = sum(sum(t) / d ** 2 for d, t in others.items()) / total, "nearby", sum(map(len, others.values()))
            else:
                want = None, "none", 0
            assert (origin, counted) == want[1:] and (temp == want[0] or temp == pytest.approx(want[0])), (city, hour)
            origins.add(origin)
    assert {"forecast", "nearby"} <= origins


def test_places_at_one_point_share_their_forecasts(spark):
    """Made-up places: two at one point, one in a zone half an hour off, one inactive and one far away."""
    places = spark.createDataFrame([("a", 10.0, 10.0, "UTC", True), ("b", 10.0, 10.0, "Asia/Kolkata", True), ("c", 11.0, 10.0, "UTC", True),
                                    ("d", 10.0, 10.0, "UTC", False), ("e", -60.0, 10.0, "UTC", True)],
                                   "city string, latitude double, longitude double, timezone string, active boolean")
    at = lambda hour: datetime(2026, 3, 1, hour)
    current = spark.createDataFrame([("b", at(6), 3.0), ("c", at(0), 9.0), ("c", at(1), 5.0), ("d", at(2), 8.0), ("x", at(2), 1.0)],
                                    "city string, forecast_hour timestamp_ntz, temp_c float")
    rows = weather_map.temperature_map(current, places, "2026-03-01", "2026-03-01").where("hour(hour_utc) < 3").orderBy("city", "hour_utc")
    got = defaultdict(list)
    for r in rows.collect():
        got[r["city"]].append(tuple(r)[3:])
    none = (None, "none", 0)
    # 06:00 in Kolkata is 00:30 UTC.
    assert got == {"a": [(3.0, "nearby", 1), (5.0, "nearby", 1), none], "b": [(3.0, "forecast", 0), (5.0, "nearby", 1), none],
                   "c": [(9.0, "forecast", 0), (5.0, "forecast", 0), none], "e": [none] * 3}
