"""Landed JSON payloads through to cleaned rows. All payloads are made up for the tests."""

import json
from datetime import datetime

from table_checks import AT
from feedlake.plans.landed import clean_landed, read_json_files
from feedlake.plans.weather import forecast_skill

DAY = "2026-03-05"
WEATHER = {"latitude": "n/a", "timezone": "UTC", "current_weather": {"weathercode": 61},
           "hourly": {"time": [f"{DAY}T09:00", f"{DAY}T10:00"], "temperature_2m": [12.5, "n/a"], "precipitation": [0.0, 1.0]}}
NEWS = {"status": "success", "results": [
    {"article_id": "a1", "title": "A long title", "description": "text", "pubDate": f"{DAY} 08:30:00", "duplicate": False},
    {"article_id": "a2", "title": "Short", "description": "text", "duplicate": False}]}
COINS = [{"id": "c1", "name": "Coin", "current_price": 2.5, "market_cap": "n/a", "last_updated": f"{DAY}T02:00:00.000Z"},
         {"id": "c2", "name": "Free", "current_price": 0}]
COUNTRIES = [{"name": {"common": "Aland", "official": "State of Aland"}, "population": 7, "area": 1.5, "timezones": ["UTC"]}]


def _file(root, source, entity, text):
    folder = root / "raw-data" / source / entity / DAY
    folder.mkdir(parents=True)
    (folder / "part-1.json").write_text(text, encoding="utf-8")


def test_files_become_cleaned_rows_and_bad_payloads_are_set_aside(spark, tmp_path):
    _file(tmp_path, "Weathers", "weather_L'Aquila + 1%", json.dumps(WEATHER))
    _file(tmp_path, "Weathers", "weather_Rome", json.dumps(WEATHER) + " junk")
    _file(tmp_path, "News", "news", json.dumps(NEWS))
    _file(tmp_path, "Crypto", "crypto", json.dumps(COINS))
    _file(tmp_path, "Countries", "countries", json.dumps(COUNTRIES))
    undated = tmp_path / "raw-data" / "News" / "news" / "today"
    undated.mkdir()
    (undated / "part-1.json").write_text(json.dumps(NEWS))
    objects = read_json_files(spark, str(tmp_path / "raw-data"))
    target = str(tmp_path / "clean")
    for _ in range(2):  # a second run replaces the days of the first
        rows = {(r["dataset"], r["entity"], r["label"], r["event_time"], r["value"]) for r in clean_landed(objects, AT, target).collect()}
        assert rows == {
            ("weather", "L'Aquila + 1%", "Rain", datetime(2026, 3, 5, 9), 12.5),
            ("news", "a1", "A long title", datetime(2026, 3, 5, 8, 30), None),
            ("crypto", "c1", "Coin", datetime(2026, 3, 5, 2), 2.5),
            ("countries", "Aland", "State of Aland", None, 7.0)}
    assert spark.read.parquet(f"{target}/weather").count() == 1
    bad = spark.read.parquet(f"{target}/quarantine").collect()
    assert {(r["object_key"], r["reason"], str(r["ingestion_date"])) for r in bad} == {
        (f"raw-data/Weathers/weather_Rome/{DAY}/part-1.json", "malformed", DAY), ("raw-data/News/news/today/part-1.json", "no_day", "unknown")}


def test_forecast_skill_compares_with_the_final_forecast(spark):
    rows = [  # hour, fetch, fetched on, position, temperature, rain
        ("A", 9, 1, 3, 1, 10.0, 0.0), ("A", 9, 1, 3, 1, 10.0, 0.0), ("A", 9, 1, 3, 2, 90.0, 0.0),
        ("A", 10, 1, 3, 3, 13.0, 1.0), ("A", 9, 2, 5, 1, 12.0, 2.0), ("A", 10, 2, 5, 2, 12.0, 2.0), ("B", 9, 3, 5, 1, 1.0, 0.0)]
    hours = spark.createDataFrame(
        [(city, datetime(2026, 3, 5, hour), fetch, datetime(2026, 3, day), f"2026-03-0{day}", position, temp, rain)
         for city, hour, fetch, day, position, temp, rain in rows],
        "city string, forecast_hour timestamp_ntz, fetch_id long, fetched_at timestamp, ingestion_date string, "
        "position int, temp_c double, precipitation_mm double")
    [score] = forecast_skill(hours).collect()
    assert (score["city"], score["lead_days"], score["pairs"], score["bias"], score["mae"], score["rain_agreement"]) == ("A", 2, 2, -0.5, 1.5, 0.5)
    assert abs(score["rmse"] - 2.5 ** 0.5) < 1e-12
