"""The raw zone: landed JSON objects and the raw feed tables.

These jobs check what arrived before any transform reads it: whether each payload
is usable JSON of the expected shape, which fields drifted from the declared
schemas, which expected objects are missing, how fresh and how late each feed is,
and how many exact repeats each raw table holds. The scans parse payload text with
Spark's VARIANT functions, so malformed text is detected per row instead of
failing or silently nulling a whole file.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import json_kind, payload_status, utc_date, utc_hours_since_day_start
from feedlake.functions.json import integral_field, number_field, text_field, whole_json
from feedlake.plans.common import log
from feedlake.operators.reshape import union_all
from feedlake.session import work_dir
from feedlake.sources.landing import land_raw, read_landed
from feedlake.sources.snapshots import write_days
from feedlake.sources.tables import read_raw

#: Root kind each source's payloads must have.
EXPECTED_ROOT = {"Weathers": "object", "News": "object", "Crypto": "array", "Countries": "array"}

#: Fields the declared feed schemas know, per source (top-level keys of object roots,
#: keys of array elements).
KNOWN_FIELDS = {
    "Weathers": ["latitude", "longitude", "timezone", "elevation", "generationtime_ms",
                 "utc_offset_seconds", "current_weather", "hourly"],
    "News": ["status", "totalResults", "results", "nextPage"],
    "Crypto": ["id", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
               "total_volume", "high_24h", "low_24h", "price_change_24h",
               "price_change_percentage_24h", "circulating_supply", "total_supply", "max_supply",
               "ath", "ath_change_percentage", "ath_date", "roi", "last_updated"],
    "Countries": ["name", "capital", "population", "region", "subregion", "languages",
                  "currencies", "timezones", "flags", "area"],
}

#: Default span of days the platform has been fetching (inclusive).
SPAN = ("2026-03-01", "2026-04-29")


def _objects(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "landed_objects")


def _expected_root() -> Column:
    expr = None
    for source, root in EXPECTED_ROOT.items():
        cond = F.col("source") == source
        expr = F.when(cond, root) if expr is None else expr.when(cond, root)
    return expr


def classify_payloads(objects: DataFrame) -> DataFrame:
    """Usability of every landed object: ``ok``, ``empty``, ``malformed``,
    ``null_document`` or ``wrong_root``, the first that applies."""
    return objects.select("object_key", "source", "ingestion_date",
                          payload_status(F.col("payload"), _expected_root()).alias("status"))


def validate_landed_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every landed object and write the unusable ones to a quarantine table
    (partitioned by day) before any transform reads them; returns the
    classification of all objects."""
    status = payload_status(F.col("payload"), _expected_root()).alias("status")
    # One scan parses each payload once; only unusable ones keep their text.
    found = _objects(spark, source_dir).select("object_key", "source", "ingestion_date", "payload", status)
    target = work_dir(spark, "payload_status")
    found.withColumn("payload", F.when(F.col("status") != "ok", F.col("payload"))).write.parquet(target)
    found = spark.read.schema(found.schema).parquet(target)
    write_days(found.where(F.col("status") != "ok"), work_dir(spark, "raw_quarantine"), name="raw_quarantine")
    return found.drop("payload")


def _quarantine(spark: SparkSession, rows: DataFrame, name: str) -> None:
    write_days(rows, work_dir(spark, name), name=name)


def scan_json_object(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse object-rooted news payloads with a declared field list: one row per
    well-formed object; malformed payloads go to quarantine with their reason."""
    news = _objects(spark, source_dir).where(F.col("source") == "News").select(
        "object_key", "ingestion_date", "payload", F.try_parse_json("payload").alias("v"),
        json_kind(F.col("payload")).alias("kind")).cache()
    bad = news.where(F.col("kind") != "object").select(
        "object_key", "ingestion_date", F.col("kind").alias("reason"))
    _quarantine(spark, bad, "news_object_quarantine")
    results = F.try_variant_get("v", "$.results", "array<variant>")
    return news.where(F.col("kind") == "object").select(
        "object_key",
        text_field("v", "$.status").alias("status"),
        integral_field("v", "$.totalResults").alias("total_results"),
        text_field("v", "$.nextPage").alias("next_page"),
        F.when(results.isNull(), 0).otherwise(F.size(results)).cast("int").alias("n_results"))


def scan_json_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse array-rooted coin payloads into one row per element; a mistyped field
    becomes null without losing the element's other fields. Malformed payloads go
    to quarantine."""
    coins = _objects(spark, source_dir).where(F.col("source") == "Crypto").select(
        "object_key", "ingestion_date", F.try_parse_json("payload").alias("v"),
        json_kind(F.col("payload")).alias("kind")).cache()
    bad = coins.where(F.col("kind") != "array").select(
        "object_key", "ingestion_date", F.col("kind").alias("reason"))
    _quarantine(spark, bad, "coin_array_quarantine")
    elems = coins.where(F.col("kind") == "array").select(
        "object_key", F.posexplode(F.try_variant_get("v", "$", "array<variant>")).alias("_p", "e"))
    return elems.select(
        "object_key", (F.col("_p") + 1).cast("int").alias("position"),
        text_field("e", "$.id").alias("coin_id"),
        number_field("e", "$.current_price").alias("current_price"),
        integral_field("e", "$.market_cap").alias("market_cap"),
        text_field("e", "$.last_updated").alias("last_updated"))


def scan_entity_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all per-city weather objects in one scan, tagging each with the city
    named in its object path (not the payload)."""
    w = _objects(spark, source_dir).where(F.col("source") == "Weathers").select(
        "object_key", F.try_parse_json("payload").alias("v"), json_kind(F.col("payload")).alias("kind"))
    city = F.regexp_extract("object_key", r"/weather_([^/]*)/", 1)
    hours = F.size(F.try_variant_get("v", "$.hourly.time", "array<variant>"))
    return w.where(F.col("kind") == "object").select(
        "object_key", city.alias("city"),
        number_field("v", "$.latitude").alias("latitude"),
        number_field("v", "$.longitude").alias("longitude"),
        F.when(hours >= 0, hours).cast("int").alias("hours"),
        text_field("v", "$.current_weather.time").alias("observation"))


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields in complete JSON payloads that the declared feed schemas do not know:
    per source, day and field, the number of payloads containing it."""
    o = _objects(spark, source_dir).select(
        "source", "ingestion_date", "object_key", whole_json(F.col("payload")).alias("v"))
    o = o.where(F.col("v").isNotNull())
    elems = F.try_variant_get("v", "$", "array<variant>")
    element_keys = F.flatten(F.transform(elems, lambda e: F.coalesce(
        F.json_object_keys(F.to_json(e)), F.array().cast("array<string>"))))
    keys = F.coalesce(F.json_object_keys(F.to_json("v")), element_keys)
    known = F.create_map(*[x for s, fields in KNOWN_FIELDS.items()
                           for x in (F.lit(s), F.array(*[F.lit(f) for f in fields]))])
    fields = o.select("source", "ingestion_date", "object_key",
                      F.explode(F.array_distinct(keys)).alias("field"), known[F.col("source")].alias("_known"))
    unknown = fields.where(~F.coalesce(F.array_contains("_known", F.col("field")), F.lit(False)))
    return unknown.groupBy("source", "ingestion_date", "field").agg(F.count(F.lit(1)).alias("objects"))


def _day_span(start: str, end: str) -> Column:
    return F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def arrivals(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1], objects: DataFrame | None = None) -> DataFrame:
    """Per day of the span and expected entity (``weather_<city>`` for each active
    location, ``news``, ``crypto``, ``countries``): objects whose key names the day
    and whose entity segment is exactly the entity. ``objects`` (default: the landed
    objects) is any table with an ``object_key``."""
    cities = read_raw(spark, source_dir, "locations").where(F.col("active")).select(
        F.concat(F.lit("weather_"), F.col("city")).alias("entity"))
    feeds = spark.createDataFrame([("news",), ("crypto",), ("countries",)], "entity string")
    grid = cities.unionByName(feeds).select(
        "entity", F.explode(F.transform(_day_span(start, end), lambda d: F.date_format(d, "yyyy-MM-dd"))).alias("ingestion_date"))
    keys = (_objects(spark, source_dir) if objects is None else objects).select(
        "object_key", F.split("object_key", "/").getItem(2).alias("entity"),
        F.explode(F.array_distinct(F.regexp_extract_all("object_key", F.lit(r"(\d{4}-\d{2}-\d{2})"), 1))).alias("ingestion_date"))
    return grid.join(keys, ["entity", "ingestion_date"], "left")


def audit_raw_arrivals(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                       end: str = SPAN[1], objects: DataFrame | None = None) -> DataFrame:
    """For each day of the span and expected entity: objects arrived and whether it
    is missing.

    Also writes the arrived object keys per day and a day status table in which a
    day with no arrivals at all is marked failed (and logged as an error), so one
    empty day fails without hiding the report of every other day. The audit of a single
    day raises an error when the day is empty. To audit a folder, pass what
    ``sources.landing.stored_objects`` lists in it as ``objects``.
    """
    found = arrivals(spark, source_dir, start, end, objects).cache()
    listing = found.where(F.col("object_key").isNotNull()).select("ingestion_date", "entity", "object_key")
    write_days(listing, work_dir(spark, "arrival_listing"), name="arrival_listing")
    counts = found.groupBy("ingestion_date", "entity").agg(F.count("object_key").alias("arrived")).cache()
    status = counts.groupBy("ingestion_date").agg(
        F.sum("arrived").alias("objects"), (F.sum("arrived") == 0).alias("failed"))
    target = work_dir(spark, "arrival_status")
    status.write.parquet(target)
    failed = spark.read.parquet(target).where(F.col("failed")).select("ingestion_date").collect()
    if failed and start == end:
        raise RuntimeError(f"no raw objects arrived for {start}")
    if failed:
        log.error("no raw objects arrived for %s", sorted(r[0] for r in failed))
    return counts.withColumn("missing", F.col("arrived") == 0)


def require_arrivals(spark: SparkSession, source_dir: str, day: str) -> int:
    """Fail when no landed object key names ``day``; returns the number that do."""
    n = _objects(spark, source_dir).where(F.col("object_key").contains(day)).count()
    if n == 0:
        raise RuntimeError(f"no raw objects arrived for {day}")
    return n


def _landing_times(spark: SparkSession, source_dir: str) -> dict[str, tuple[DataFrame, str]]:
    return {
        "weather": (read_raw(spark, source_dir, "forecast_docs"), "fetched_at"),
        "news": (read_raw(spark, source_dir, "news_responses"), "fetched_at"),
        "crypto": (read_raw(spark, source_dir, "coin_quotes"), "landed_at"),
        "countries": (read_raw(spark, source_dir, "country_records"), "fetched_at"),
        "raw": (_objects(spark, source_dir), "landed_at"),
    }


def data_freshness(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Per raw dataset: newest day, latest landing time, days covered and days of
    the span with no row."""
    span_days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    parts = []
    for name, (df, landed) in _landing_times(spark, source_dir).items():
        in_span = F.when(F.col("ingestion_date").between(start, end), F.col("ingestion_date"))
        parts.append(df.agg(
            F.lit(name).alias("dataset"), F.max("ingestion_date").alias("latest_day"),
            F.max(landed).alias("latest_landing"), F.countDistinct("ingestion_date").alias("days_present"),
            (F.lit(span_days) - F.countDistinct(in_span)).cast("long").alias("days_missing")))
    return union_all(parts)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows that landed on a later UTC day than the day they belong to, per
    dataset and day, with the worst delay in hours from that day's midnight UTC."""
    parts = []
    for name, (df, landed) in _landing_times(spark, source_dir).items():
        if name == "countries":
            continue
        late = utc_date(F.col(landed)) > F.to_date("ingestion_date")
        parts.append(df.where(late).groupBy("ingestion_date").agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max(utc_hours_since_day_start(F.col(landed), F.col("ingestion_date"))).alias("max_delay_hours"))
            .select(F.lit(name).alias("dataset"), "ingestion_date", "late_rows", "max_delay_hours"))
    return union_all(parts)


def exact_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of every raw table, comparing whole rows
    including nested values."""
    parts = []
    for name in ["locations", "country_records", "forecast_docs", "news_responses", "coin_quotes", "landed_objects"]:
        df = read_raw(spark, source_dir, name)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.lit(name).alias("table_name"), F.sum("_n").cast("long").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows")))
    return union_all(parts).select("table_name", F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows",
                      (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("repeated"))


def land_raw_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every landed payload in a raw zone partitioned by source and day
    (a rerun replaces that day's objects of its sources) and return what the zone holds
    per source, entity and day."""
    root = work_dir(spark, "raw_zone")
    objects = _objects(spark, source_dir).select(
        "object_key", "source", F.split("object_key", "/").getItem(2).alias("entity"),
        "ingestion_date", "size_bytes", "landed_at", "content_type", "payload")
    land_raw(objects, root)
    return (read_landed(spark, root).groupBy("source", "entity", "ingestion_date")
            .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes")))
