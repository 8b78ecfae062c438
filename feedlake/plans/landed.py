"""From landed JSON to cleaned snapshots.

The payloads in the raw zone are read with the declared feed schemas and go through the
same cleaning as the nested raw tables. City and day come from the object's key, since
the payloads do not name them. A value of the wrong kind, such as ``n/a`` in place of a
number, becomes null and costs no other field.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.json import whole_json
from feedlake.operators.reshape import union_all
from feedlake.plans.common import write_snapshot
from feedlake.plans.countries import clean_countries
from feedlake.plans.crypto import clean_crypto
from feedlake.plans.news import clean_news
from feedlake.plans.raw_zone import classify_payloads
from feedlake.plans.weather import clean_weather
from feedlake.schemas import (
    CLEAN_COUNTRIES,
    CLEAN_CRYPTO,
    CLEAN_NEWS,
    CLEAN_WEATHER,
    COIN_QUOTES,
    COUNTRY_RECORDS,
    FORECAST_DOCS,
    NEWS_RESPONSES,
)
from feedlake.session import run_clock, work_dir
from feedlake.sources.landing import object_key
from feedlake.sources.snapshots import write_days
from feedlake.sources.tables import read_raw

#: Columns of the raw tables that come from the object's key or the landing, not from the payload.
_ABOUT = {"fetch_id", "response_id", "city", "ingestion_date", "fetched_at", "landed_at"}


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed objects from JSON files under ``path``, one object a file.

    Files lie in ``<root>/<source>/<entity>/<day>/``, and ``object_key`` is the path from
    the root folder's name on.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    keyed = files.select(object_key(F.col("_metadata.file_path")).alias("object_key"), F.col("value").alias("payload"))
    return keyed.withColumns({"source": F.split("object_key", "/")[1], "ingestion_date": _day()})


def _day() -> Column:
    return F.regexp_extract("object_key", r"/(\d{4}-\d{2}-\d{2})/", 1)


def _records(objects: DataFrame, source: str, schema: T.StructType, many: bool) -> DataFrame:
    """Records of one source's payloads with the fields of its raw table."""
    fields = T.StructType([f for f in schema.fields if f.name not in _ABOUT]).simpleString()
    value = F.try_variant_get(whole_json(F.col("payload")), "$", f"array<{fields}>" if many else fields)
    return (objects.where(F.col("source") == source)
            .select("object_key", _day().alias("ingestion_date"), F.lit(None).cast("timestamp").alias("fetched_at"),
                    (F.explode(value) if many else value).alias("record"))
            .select("object_key", "ingestion_date", "fetched_at", "record.*"))


def _landed_weather(objects: DataFrame, at: datetime) -> DataFrame:
    city = F.regexp_extract("object_key", r"weather_([^/]*)/", 1)
    docs = _records(objects, "Weathers", FORECAST_DOCS, False).withColumns({"city": city, "fetch_id": F.col("object_key")})
    return clean_weather(docs, at, ["fetch_id"]).withColumnRenamed("fetch_id", "object_key")


def _landed_news(objects: DataFrame, at: datetime) -> DataFrame:
    envelopes = _records(objects, "News", NEWS_RESPONSES, False).withColumnRenamed("object_key", "response_id")
    return clean_news(envelopes, at, ["response_id"]).withColumnRenamed("response_id", "object_key")


def _landed_crypto(objects: DataFrame, at: datetime) -> DataFrame:
    return clean_crypto(_records(objects, "Crypto", COIN_QUOTES, True), at, ["object_key"])


def _landed_countries(objects: DataFrame, at: datetime) -> DataFrame:
    return clean_countries(_records(objects, "Countries", COUNTRY_RECORDS, True), at, ["object_key"])


def _utc_wall_clock(name: str) -> str:
    """SQL for an instant's date and time in UTC, whatever the session's time zone."""
    return f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(unix_micros({name}) as decimal(18, 0)) / 1000000)"


#: Per dataset: its source, cleaning, snapshot schema, and what names, labels, dates and measures a row.
FEEDS: dict[str, tuple[str, Callable[[DataFrame, datetime], DataFrame], T.StructType, tuple[str, str, str, str]]] = {
    "weather": ("Weathers", _landed_weather, CLEAN_WEATHER, ("city", "weather_description", "forecast_hour", "temp_c")),
    "news": ("News", _landed_news, CLEAN_NEWS, ("article_id", "title", _utc_wall_clock("published_at"), "null")),
    "crypto": ("Crypto", _landed_crypto, CLEAN_CRYPTO, ("coin_id", "name", _utc_wall_clock("last_updated"), "price_usd")),
    "countries": ("Countries", _landed_countries, CLEAN_COUNTRIES, ("country_name", "official_name", "null", "population")),
}


def clean_landed(objects: DataFrame, at: datetime, target: str) -> DataFrame:
    """Clean landed ``objects`` (``object_key``, ``source``, ``ingestion_date``, ``payload``).

    Writes one snapshot table per dataset under ``target``, replacing only the days read,
    and the unusable payloads with their reason to ``target``/quarantine, those whose key names
    no day under the day ``unknown``. Snapshots carry the
    ``object_key`` of each row beside the cleaned columns. Returns one row per cleaned row.
    """
    spark, target = objects.sparkSession, target.rstrip("/")
    undated = _day() == ""
    reason = F.when(undated, "no_day").otherwise(F.col("status"))
    day = F.when(undated, "unknown").otherwise(F.col("ingestion_date"))
    bad = classify_payloads(objects).where(reason != "ok").select("object_key", "source", day.alias("ingestion_date"), reason.alias("reason"))
    objects = objects.where(~undated)
    days = [r[0] for r in objects.select(_day()).distinct().collect()]
    write_days(bad, f"{target}/quarantine", days, name="landed_quarantine")
    # Text that is no whole JSON value, or has another root, reads as null and gives no rows.
    parts = []
    for dataset, (source, clean, schema, (entity, label, event_time, value)) in FEEDS.items():
        full = T.StructType([*schema.fields, T.StructField("object_key", T.StringType())])
        read = objects.where(F.col("source") == source).select(_day().alias("ingestion_date"))
        rows = write_snapshot(spark, clean(objects, at), f"{target}/{dataset}", full, f"landed_{dataset}", read)
        parts.append(rows.selectExpr(
            f"'{dataset}' AS dataset", "object_key", "ingestion_date", f"{entity} AS entity", f"{label} AS label",
            f"cast({event_time} AS timestamp_ntz) AS event_time", f"cast({value} AS double) AS value"))
    return union_all(parts)


def clean_raw_zone(spark: SparkSession, source_dir: str, at: datetime | None = None, target: str | None = None) -> DataFrame:
    """Clean all four feeds straight from the landed JSON and write their daily snapshots."""
    return clean_landed(read_raw(spark, source_dir, "landed_objects"), run_clock(spark, at), target or work_dir(spark, "landed"))
