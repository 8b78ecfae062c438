"""Hand-written edge-case payloads for the four cleaning pipelines, with ANSI mode
on and off. All values are made up for the tests."""

import json

import pytest

from table_checks import AT
from feedlake.plans import countries, crypto, news, weather
from feedlake.schemas import COIN_QUOTES, COUNTRY_RECORDS, FORECAST_DOCS, NEWS_RESPONSES


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def _frame(spark, schema, docs):
    return spark.read.schema(schema).json(spark.sparkContext.parallelize([json.dumps(d) for d in docs]))


WEATHER_DOC = {
    "latitude": 40.71, "longitude": -74.01, "timezone": "America/New_York", "elevation": 32.0,
    "city": "New York", "ingestion_date": "2024-01-15",
    "current_weather": {"temperature": 3.5, "windspeed": 12.0, "winddirection": 270, "weathercode": 61,
                        "is_day": 1, "time": "2024-01-15T09:15"},
    "hourly": {
        "time": ["2024-01-15T00:00", "2024-01-15T01:00", "2024-01-15T02:00", "2024-01-15T03:00",
                 "2024-01-15T04:00", "2024-01-15T05:00", "2024-01-15T06:00", "2024-01-15T07:00",
                 "n/a", "2024-01-15T09:00"],
        "temperature_2m": [2.25, 59.96, -89.96, 60.0, -90.0, None, 1.0, 1.0, 1.0, 1.0],
        "precipitation": [0.125, 0.0, 0.0, 0.0, 0.0, 0.0, -0.1, None, 0.0]},
}


def test_weather_edge_cases(spark, ansi):
    rows = weather.clean_weather(_frame(spark, FORECAST_DOCS, [WEATHER_DOC]), AT).collect()
    got = sorted((r["forecast_hour"].hour, r["temp_c"], r["precipitation_mm"], r["weather_description"]) for r in rows)
    assert got == [(0, pytest.approx(2.3), pytest.approx(0.13), "Rain"), (1, 60.0, 0.0, "Rain"),
                   (2, -90.0, 0.0, "Rain")]
    assert rows[0]["observation_time"].isoformat() == "2024-01-15T09:15:00"


def test_weather_variants(spark, ansi):
    no_precip = json.loads(json.dumps(WEATHER_DOC))
    del no_precip["hourly"]["precipitation"]
    assert weather.clean_weather(_frame(spark, FORECAST_DOCS, [no_precip]), AT).count() == 0
    for code in (96, None):
        doc = json.loads(json.dumps(WEATHER_DOC))
        doc["current_weather"]["weathercode"] = code
        labels = {r[0] for r in weather.clean_weather(_frame(spark, FORECAST_DOCS, [doc]), AT)
                  .select("weather_description").collect()}
        assert labels == {"Unknown"}


NEWS_DOC = {"ingestion_date": "2024-01-15", "response_id": 1, "results": [
    {"article_id": "a1", "title": "Harbour reopens", "description": "Ships return.",
     "link": "https://example.org/a1", "source_id": "ex", "source_name": "Example",
     "source_priority": 120, "language": "english", "country": ["india", "japan"],
     "category": ["business", "top"], "keywords": ["port", None, "trade"],
     "pubDate": "2024-01-15 08:30:00", "duplicate": False},
    {"article_id": "a2", "title": "Sixsix", "description": "only available here", "keywords": [],
     "pubDate": "2024-01-15T08:30:00", "duplicate": False},
    {"article_id": "a2", "title": "Same id again", "description": "", "duplicate": False},
    {"article_id": "a3", "title": "Five5", "description": "x", "duplicate": False},
    {"article_id": "a4", "title": None, "description": "x", "duplicate": False},
    {"article_id": "a5", "title": "No description", "description": None, "duplicate": False},
    {"article_id": "a6", "title": "Paywalled", "description": "ONLY AVAILABLE IN PAID PLANS", "duplicate": False},
    {"article_id": "a7", "title": "Flagged copy", "description": "x", "duplicate": True},
    {"article_id": "a8", "title": "Flag missing", "description": "x"}]}


def test_news_edge_cases(spark, ansi):
    env = _frame(spark, NEWS_RESPONSES, [NEWS_DOC])
    rows = news.clean_news(env, AT).collect()
    got = sorted(((r["article_id"], r["country"], r["keywords"], r["published_at"] is None) for r in rows), key=str)
    assert got == sorted([("a1", "india, japan", "port, trade", False), ("a2", None, "", True),
                          ("a2", None, None, True)], key=str)
    a1 = next(r for r in rows if r["article_id"] == "a1")
    assert a1["published_at"].isoformat() == "2024-01-15T08:30:00"
    reasons = sorted((r["article_id"], r["reason"]) for r in news.dropped_articles(env).collect())
    assert reasons == [("a3", "short_title"), ("a4", "null_title"), ("a5", "null_description"),
                       ("a6", "paywalled"), ("a7", "flagged_duplicate"), ("a8", "null_flag")]


def test_news_variants(spark, ansi):
    assert news.clean_news(_frame(spark, NEWS_RESPONSES, [{"results": []}]), AT).count() == 0
    doc = json.loads(json.dumps(NEWS_DOC))
    for a in doc["results"]:
        a["keywords"] = None
    assert news.clean_news(_frame(spark, NEWS_RESPONSES, [doc]), AT).where("keywords IS NULL").count() == 3


COINS = [
    {"id": "alpha", "symbol": "alp", "name": "Alpha", "current_price": 67234.5678,
     "market_cap": 1320000000000, "market_cap_rank": 1, "total_volume": 1500.9,
     "high_24h": 68000, "low_24h": 66000, "price_change_24h": -765.5,
     "price_change_percentage_24h": -1.125, "circulating_supply": 19700001,
     "total_supply": 21000000, "max_supply": None, "ath": 73000, "ath_change_percentage": -7.8979,
     "ath_date": "2023-03-14T07:10:36.635Z", "last_updated": "2024-01-15T09:00:00.000Z", "roi": None},
    {"id": "beta", "current_price": 2.5, "roi": {"percentage": 4210.5}},
    {"id": "dust", "current_price": 0.00001234, "ath_date": "n/a"},
    {"id": "zero", "current_price": 0}, {"id": "negative", "current_price": -1},
    {"id": "unpriced", "current_price": None}, {"id": None, "current_price": 1},
]


def test_crypto_edge_cases(spark, ansi):
    rows = {r["coin_id"]: r for r in crypto.clean_crypto(_frame(spark, COIN_QUOTES, COINS), AT).collect()}
    assert set(rows) == {"alpha", "beta", "dust"}
    a = rows["alpha"]
    assert a["price_usd"] == 67234.5703125 and a["circulating_supply"] == 19700000.0
    assert a["volume_24h"] == 1500 and a["price_change_24h_pct"] == pytest.approx(-1.13)
    assert a["ath_change_percentage"] == pytest.approx(-7.9) and a["roi_pct"] is None
    assert rows["beta"]["roi_pct"] == 4210.5
    assert rows["dust"]["price_usd"] == 0.0 and rows["dust"]["ath_date"] is None


COUNTRIES = [
    {"name": {"common": "Aland", "official": "Republic of Aland"}, "region": "Europe",
     "subregion": "North", "population": 5000000, "area": 1200.5, "timezones": ["UTC+02:00", "UTC+01:00"]},
    {"name": {"common": "Empty Isle"}, "population": 0, "area": 49.0, "timezones": []},
    {"name": {"common": "Odd Area"}, "population": 10, "area": -1.0},
    {"name": {"common": "Negative"}, "population": -1, "area": 1.0},
    {"name": {"common": "Uncounted"}, "population": None, "area": 1.0},
    {"name": {"common": "Unmeasured"}, "population": 1, "area": None},
    {"name": None, "population": 1, "area": 1.0},
]


def test_countries_edge_cases(spark, ansi):
    rows = {r["country_name"]: r["primary_timezone"] for r in
            countries.clean_countries(_frame(spark, COUNTRY_RECORDS, COUNTRIES), AT).collect()}
    assert rows == {"Aland": "UTC+02:00", "Empty Isle": None, "Odd Area": None}
