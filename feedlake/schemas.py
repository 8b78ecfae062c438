"""Declared schemas of the raw feeds, the cleaned snapshots and the serving tables.

Raw feeds are read with these schemas rather than inferred ones: inference picks
strings for a field that happens to be always null, and a declared schema lets the
Parquet scan prune nested fields the jobs never touch.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampType()
F32 = T.FloatType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOCATIONS = _struct(
    ("city", S), ("latitude", D), ("longitude", D), ("timezone", S), ("elevation", D),
    ("country", S), ("active", B),
)

CURRENT_WEATHER = _struct(
    ("temperature", D), ("windspeed", D), ("winddirection", D), ("weathercode", L),
    ("is_day", L), ("time", S),
)
HOURLY = _struct(
    ("time", T.ArrayType(S)), ("temperature_2m", T.ArrayType(D)),
    ("precipitation", T.ArrayType(D)),
)
FORECAST_DOCS = _struct(
    ("fetch_id", L), ("city", S), ("ingestion_date", S), ("fetched_at", TS),
    ("latitude", D), ("longitude", D), ("generationtime_ms", D), ("utc_offset_seconds", L),
    ("timezone", S), ("elevation", D), ("current_weather", CURRENT_WEATHER), ("hourly", HOURLY),
)

ARTICLE = _struct(
    ("article_id", S), ("title", S), ("link", S), ("keywords", T.ArrayType(S)),
    ("creator", T.ArrayType(S)), ("description", S), ("content", S), ("pubDate", S),
    ("pubDateTZ", S), ("image_url", S), ("source_id", S), ("source_name", S),
    ("source_priority", L), ("source_url", S), ("language", S), ("country", T.ArrayType(S)),
    ("category", T.ArrayType(S)), ("duplicate", B),
)
NEWS_RESPONSES = _struct(
    ("response_id", L), ("ingestion_date", S), ("fetched_at", TS), ("status", S),
    ("total_results", L), ("next_page", S), ("results", T.ArrayType(ARTICLE)),
)

ROI = _struct(("times", D), ("currency", S), ("percentage", D))
COIN_QUOTES = _struct(
    ("id", S), ("symbol", S), ("name", S), ("current_price", D), ("market_cap", L),
    ("market_cap_rank", L), ("total_volume", D), ("high_24h", D), ("low_24h", D),
    ("price_change_24h", D), ("price_change_percentage_24h", D), ("circulating_supply", D),
    ("total_supply", D), ("max_supply", D), ("ath", D), ("ath_change_percentage", D),
    ("ath_date", S), ("roi", ROI), ("last_updated", S), ("ingestion_date", S),
    ("fetched_at", TS), ("landed_at", TS),
)

COUNTRY_RECORDS = _struct(
    ("ingestion_date", S), ("fetched_at", TS),
    ("name", _struct(("common", S), ("official", S))),
    ("capital", T.ArrayType(S)), ("region", S), ("subregion", S), ("population", L),
    ("area", D), ("timezones", T.ArrayType(S)), ("languages", T.ArrayType(S)),
    ("currencies", T.ArrayType(_struct(("code", S), ("name", S), ("symbol", S)))),
    ("flags", _struct(("png", S), ("svg", S), ("alt", S))),
)

LANDED_OBJECTS = _struct(
    ("object_key", S), ("source", S), ("ingestion_date", S), ("size_bytes", L),
    ("landed_at", TS), ("content_type", S), ("payload", S),
)

#: The raw tables and their declared schemas.
RAW_TABLES: dict[str, T.StructType] = {
    "locations": LOCATIONS,
    "country_records": COUNTRY_RECORDS,
    "forecast_docs": FORECAST_DOCS,
    "news_responses": NEWS_RESPONSES,
    "coin_quotes": COIN_QUOTES,
    "landed_objects": LANDED_OBJECTS,
}

# Cleaned snapshot tables, in their published column order.
CLEAN_WEATHER = _struct(
    ("latitude", D), ("longitude", D), ("timezone", S), ("elevation", D),
    ("current_temp_c", F32), ("current_windspeed_kmh", F32), ("wind_direction_deg", F32),
    ("weather_code", L), ("is_day", L), ("observation_time", T.TimestampNTZType()),
    ("forecast_hour", T.TimestampNTZType()), ("temp_c", F32), ("precipitation_mm", F32),
    ("weather_description", S), ("city", S), ("ingestion_date", S), ("ingested_at", TS),
)
CLEAN_NEWS = _struct(
    ("article_id", S), ("title", S), ("description", S), ("url", S), ("source", S),
    ("source_name", S), ("source_priority", L), ("language", S), ("country", S),
    ("category", S), ("keywords", S), ("published_at", TS), ("is_duplicate", B),
    ("ingestion_date", S), ("ingested_at", TS),
)
CLEAN_CRYPTO = _struct(
    ("coin_id", S), ("symbol", S), ("name", S), ("price_usd", F32), ("market_cap", L),
    ("rank", L), ("volume_24h", L), ("high_24h", F32), ("low_24h", F32),
    ("price_change_24h", F32), ("price_change_24h_pct", F32), ("circulating_supply", F32),
    ("total_supply", F32), ("max_supply", F32), ("ath", F32), ("ath_change_percentage", F32),
    ("ath_date", TS), ("last_updated", TS), ("roi_pct", F32), ("ingestion_date", S),
    ("ingested_at", TS),
)
CLEAN_COUNTRIES = _struct(
    ("country_name", S), ("official_name", S), ("region", S), ("subregion", S),
    ("population", L), ("area", D), ("primary_timezone", S), ("ingestion_date", S),
    ("ingested_at", TS),
)

CLEAN_TABLES: dict[str, T.StructType] = {
    "weather": CLEAN_WEATHER,
    "news": CLEAN_NEWS,
    "crypto": CLEAN_CRYPTO,
    "countries": CLEAN_COUNTRIES,
}
