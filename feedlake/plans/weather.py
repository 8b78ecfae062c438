"""Weather forecasts: cleaning and the analytics on the current forecast.

A forecast document holds one place's current observation and parallel hourly
arrays (time, temperature, precipitation). Cleaning zips the arrays into one row
per forecast hour, types and validates the values, labels the observed weather
and rounds the measures. The order cast, filter, round, stamp is part of the
result: a temperature of 59.96 passes the bound and is then stored as 60.0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.casts import wall_clock_seconds
from feedlake.functions import (
    haversine_km,
    parse_wall_clock,
    round_half_up,
    to_float,
    wall_clock_kind,
    wall_clock_to_utc,
    weather_label,
)
from feedlake.operators.latest import latest_by_key
from feedlake.operators.reshape import unnest_parallel
from feedlake.operators.rules import first_failing, lower_bound, open_range, required
from feedlake.plans.common import stamp, write_snapshot
from feedlake.schemas import CLEAN_WEATHER
from feedlake.session import run_clock, work_dir
from feedlake.sources.snapshots import write_days
from feedlake.sources.merge import merge_latest
from feedlake.sources.tables import read_raw

TEMP_LOW, TEMP_HIGH = -90, 60

#: Documents whose hourly rows one task writes.
DOCS_PER_TASK = 4000

_HOURLY = {"hour_text": "hourly.time", "temp_raw": "hourly.temperature_2m",
           "precip_raw": "hourly.precipitation"}
_DOC_COLS = ["fetch_id", "fetched_at", "city", "ingestion_date", "latitude", "longitude",
             "timezone", "elevation", "current_weather"]


def forecast_positions(docs: DataFrame) -> DataFrame:
    """Every hourly position of every document, typed but not yet validated.

    As many positions as the longest of the three arrays; a shorter array gives
    null past its end and a null array gives no positions. Carries the document's
    ``fetch_id``, ``fetched_at`` and the 1-based ``position``.
    """
    rows = unnest_parallel(docs.select(*_DOC_COLS, "hourly"), _HOURLY, keep=_DOC_COLS, position="position")
    cw = F.col("current_weather")
    return rows.select(
        "latitude", "longitude", "timezone", "elevation",
        to_float(cw["temperature"]).alias("current_temp_c"),
        to_float(cw["windspeed"]).alias("current_windspeed_kmh"),
        to_float(cw["winddirection"]).alias("wind_direction_deg"),
        cw["weathercode"].alias("weather_code"),
        cw["is_day"].alias("is_day"),
        parse_wall_clock(cw["time"]).alias("observation_time"),
        parse_wall_clock(F.col("hour_text")).alias("forecast_hour"),
        to_float(F.col("temp_raw")).alias("temp_c"),
        to_float(F.col("precip_raw")).alias("precipitation_mm"),
        weather_label(cw["weathercode"]).alias("weather_description"),
        "city", "ingestion_date", "fetch_id", "fetched_at", "position",
    )


def keep_hour() -> Column:
    """An hourly row is kept when its temperature lies strictly inside the bounds,
    its precipitation is not negative and its hour was readable."""
    return (open_range(F.col("temp_c"), TEMP_LOW, TEMP_HIGH)
            & lower_bound(F.col("precipitation_mm"), 0)
            & required(F.col("forecast_hour")))


def reject_reason() -> Column:
    """The first check an hourly row fails, in the order the cleaning applies them."""
    return first_failing([
        ("bad_time", F.col("forecast_hour").isNotNull()),
        ("null_temp", F.col("temp_c").isNotNull()),
        ("temp_out_of_range", open_range(F.col("temp_c"), TEMP_LOW, TEMP_HIGH)),
        ("null_precip", F.col("precipitation_mm").isNotNull()),
        ("negative_precip", lower_bound(F.col("precipitation_mm"), 0)),
    ])


def clean_weather(docs: DataFrame, at: datetime, extra: Sequence[str] = ()) -> DataFrame:
    """Validated, labelled and rounded hourly rows in the cleaned column order.

    ``extra`` names document columns to carry along (``fetch_id``, ``fetched_at``,
    ``position``) for jobs that upsert or audit the rows.
    """
    kept = forecast_positions(docs).where(keep_hour())
    rounded = (kept.withColumn("temp_c", round_half_up(F.col("temp_c"), 1))
               .withColumn("precipitation_mm", round_half_up(F.col("precipitation_mm"), 2)))
    cols = [c for c in CLEAN_WEATHER.fieldNames() if c != "ingested_at"]
    return stamp(rounded, at).select(*cols, "ingested_at", *extra)


def clean_weather_by_day(docs: DataFrame, at: datetime, extra: Sequence[str] = ()) -> DataFrame:
    """As ``clean_weather``, with the rows of a day together, ready to be written by day.

    The compact documents are dealt to tasks, not the up to 168 rows that each of them makes.
    A task sorts its rows before it writes them, so it gets about ``DOCS_PER_TASK`` documents
    however many there are.
    """
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(docs.count() / DOCS_PER_TASK))
    return clean_weather(docs.select(*_DOC_COLS, "hourly").repartitionByRange(tasks, "ingestion_date", "fetch_id"), at, extra)


def _docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "forecast_docs")


def clean_weather_job(spark: SparkSession, source_dir: str, at: datetime | None = None,
                      target: str | None = None) -> DataFrame:
    """Clean every forecast document under ``source_dir`` and write one weather
    snapshot partition per ingestion day (replacing only those days). Logs kept
    rows per city and in total; returns the snapshot read back."""
    at = run_clock(spark, at)
    raw = _docs(spark, source_dir)
    cleaned = clean_weather_by_day(raw, at)
    target = target or work_dir(spark, "weather")
    return write_snapshot(spark, cleaned, target, CLEAN_WEATHER, "weather", raw, report_by=["city"], dealt=True)


def cleaned_hours(spark: SparkSession, source_dir: str, at: datetime | None = None) -> DataFrame:
    """Cleaned hourly rows with their document's ``fetch_id`` and ``fetched_at``."""
    return clean_weather(_docs(spark, source_dir), run_clock(spark, at),
                         extra=["fetch_id", "fetched_at"])


# --- current forecast ---------------------------------------------------------

LATEST_COLS = ["temp_c", "precipitation_mm", "weather_description", "fetch_id", "fetched_at",
               "ingestion_date"]


def latest_forecast(hours: DataFrame) -> DataFrame:
    """Current forecast per city and forecast hour: the row of the latest document
    (latest ``fetched_at``, then larger ``fetch_id``). An aggregation, so applying
    documents in any order or batch gives the same table."""
    return latest_by_key(hours, ["city", "forecast_hour"],
                         [F.col("fetched_at"), F.col("fetch_id")], LATEST_COLS)


def merge_forecasts(hours: DataFrame, target: str) -> DataFrame:
    """Upsert cleaned hours into the current-forecast table at ``target`` and return the table.

    The table is partitioned by the day of the forecast hour, so a fetch rewrites the few days
    it forecasts.
    """
    rows = hours.select("city", "forecast_hour", *LATEST_COLS)
    return merge_latest(rows, target, ["city", "forecast_hour"], ["fetched_at", "fetch_id"], F.to_date("forecast_hour").cast("string"))


def weather_latest_forecast(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge every fetch's cleaned hours into a current-forecast table keyed by city
    and forecast hour, the latest fetch winning; returns the table."""
    return merge_forecasts(cleaned_hours(spark, source_dir), target or work_dir(spark, "current_forecast"))


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_forecast(cleaned_hours(spark, source_dir))


def weather_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and local calendar day of the current forecast: hours covered,
    temperature range and mean, and total precipitation."""
    cur = _current(spark, source_dir)
    return (cur.groupBy("city", F.to_date("forecast_hour").alias("forecast_date"))
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c"),
                 F.avg(F.col("temp_c").cast("double")).alias("avg_temp_c"),
                 F.sum(F.col("precipitation_mm").cast("double")).alias("total_precipitation_mm")))


def precipitation_rolling_24h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precipitation accumulated over the trailing 24 hours (t - 24h, t] of the
    current forecast, per city and hour; missing hours are simply absent."""
    cur = _current(spark, source_dir).withColumn("_s", wall_clock_seconds(F.col("forecast_hour")))
    w = Window.partitionBy("city").orderBy("_s").rangeBetween(-24 * 3600 + 1, 0)
    return cur.select(
        "city", "forecast_hour",
        F.sum(F.col("precipitation_mm").cast("double")).over(w).alias("precip_24h"),
        F.count(F.lit(1)).over(w).cast("int").alias("hours_24h"))


def warm_spells(spark: SparkSession, source_dir: str, threshold: float = 30.0,
                min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive forecast hours at or above
    ``threshold`` degrees per city; a missing or cooler hour ends a run."""
    cur = _current(spark, source_dir).where(F.col("temp_c") >= threshold)
    hour_no = F.floor(wall_clock_seconds(F.col("forecast_hour")) / 3600)
    w = Window.partitionBy("city").orderBy("forecast_hour")
    # Consecutive hours share (hour number - row number): the classic gaps-and-islands key.
    runs = cur.withColumn("_run", hour_no - F.row_number().over(w))
    return (runs.groupBy("city", "_run")
            .agg(F.min("forecast_hour").alias("start_hour"), F.max("forecast_hour").alias("end_hour"),
                 F.count(F.lit(1)).cast("int").alias("hours"), F.max("temp_c").alias("max_temp_c"))
            .where(F.col("hours") >= min_hours).drop("_run"))


def temperature_anomalies(spark: SparkSession, source_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Current-forecast hours more than ``sigmas`` population standard deviations
    from the city's mean temperature, with their z-score."""
    cur = _current(spark, source_dir)
    stats = cur.groupBy("city").agg(F.avg(F.col("temp_c").cast("double")).alias("_m"),
                                    F.stddev_pop(F.col("temp_c").cast("double")).alias("_sd"))
    z = (F.col("temp_c") - F.col("_m")) / F.col("_sd")
    return (cur.join(stats, "city")
            .where((F.col("_sd") > 0) & (F.abs(F.col("temp_c") - F.col("_m")) > sigmas * F.col("_sd")))
            .select("city", "forecast_hour", "temp_c", z.alias("z")))


# --- documents ---------------------------------------------------------------

def weather_code_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast documents per city, day and observed weather label."""
    docs = _docs(spark, source_dir)
    return (docs.groupBy("city", "ingestion_date",
                         weather_label(F.col("current_weather.weathercode")).alias("weather_description"))
            .agg(F.count(F.lit(1)).alias("documents")))


def _positions_per_doc() -> Column:
    h = F.col("hourly")
    longest = F.greatest(F.size(h["time"]), F.size(h["temperature_2m"]), F.size(h["precipitation"]))
    complete = h["time"].isNotNull() & h["temperature_2m"].isNotNull() & h["precipitation"].isNotNull()
    return F.when(complete, longest).otherwise(0)


def weather_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and ingestion day: documents, hourly positions that arrived, rows kept
    by cleaning and rows dropped."""
    docs = _docs(spark, source_dir)
    arrived = docs.groupBy("city", "ingestion_date").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(_positions_per_doc()).cast("long").alias("positions"))
    kept = (forecast_positions(docs).where(keep_hour())
            .groupBy("city", "ingestion_date").agg(F.count(F.lit(1)).alias("kept")))
    return (arrived.join(kept, ["city", "ingestion_date"], "left")
            .select("city", "ingestion_date", "documents", "positions",
                    F.coalesce("kept", F.lit(0)).alias("kept"))
            .withColumn("dropped", F.col("positions") - F.col("kept")))


def rejected_hours(docs: DataFrame) -> DataFrame:
    """Every hourly position the cleaning rejects, with the first reason; a document
    without usable arrays gives one ``no_hourly`` row with a null position."""
    h = F.col("hourly")
    no_arrays = docs.where(h.isNull() | h["time"].isNull() | h["temperature_2m"].isNull()
                           | h["precipitation"].isNull())
    whole = no_arrays.select("fetch_id", "city", "ingestion_date",
                             F.lit(None).cast("int").alias("position"), F.lit("no_hourly").alias("reason"))
    rejected = (forecast_positions(docs).withColumn("reason", reject_reason())
                .where(F.col("reason").isNotNull())
                .select("fetch_id", "city", "ingestion_date", "position", "reason"))
    return whole.unionByName(rejected)


def weather_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every rejected hourly row, with its reason, to a quarantine table
    partitioned by day and return it."""
    target = work_dir(spark, "weather_quarantine")
    rejected = rejected_hours(_docs(spark, source_dir))
    write_days(rejected, target, name="weather_quarantine")
    return spark.read.schema(rejected.schema).parquet(target).select(
        "fetch_id", "city", F.col("ingestion_date").cast("string").alias("ingestion_date"),
        "position", "reason")


def forecast_revision_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far earlier forecasts of a city and hour differ from the current one, by
    lead time in days (ingestion day to forecast day)."""
    hours = cleaned_hours(spark, source_dir)
    ref = latest_forecast(hours).select("city", "forecast_hour", F.col("fetch_id").alias("_ref_id"),
                                        F.col("temp_c").alias("_ref_temp"))
    lead = F.datediff(F.to_date("forecast_hour"), F.to_date("ingestion_date")).cast("int")
    return (hours.join(ref, ["city", "forecast_hour"])
            .where(F.col("fetch_id") != F.col("_ref_id"))
            .groupBy(lead.alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(F.abs(F.col("temp_c").cast("double") - F.col("_ref_temp").cast("double"))).alias("mean_abs_diff")))


def forecast_skill(hours: DataFrame) -> DataFrame:
    """Errors of earlier forecasts against the final one, per city, forecast date and days of lead.

    ``hours`` are cleaned hours with ``fetch_id``, ``fetched_at`` and ``position``. Copies
    of a document count once, and of an hour listed twice in a document the first."""
    measures = F.struct(F.col("temp_c").cast("double").alias("temp"), (F.col("precipitation_mm") > 0).alias("rain"))
    once = hours.groupBy("city", "forecast_hour", "fetch_id").agg(
        F.min(F.struct("position", "fetched_at", "ingestion_date", measures.alias("seen"))).alias("f")).select(
        "city", "forecast_hour", "fetch_id", "f.*")
    final = F.max(F.struct("fetched_at", "fetch_id", "seen")).over(Window.partitionBy("city", "forecast_hour"))
    earlier = once.withColumn("final", final).where(~F.col("fetch_id").eqNullSafe(F.col("final.fetch_id")))
    date = F.to_date("forecast_hour")
    error = F.col("seen.temp") - F.col("final.seen.temp")
    return (earlier.groupBy("city", date.alias("forecast_date"),
                            F.datediff(date, F.to_date("ingestion_date")).cast("int").alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
                 F.sqrt(F.avg(error * error)).alias("rmse"),
                 F.avg((F.col("seen.rain") == F.col("final.seen.rain")).cast("double")).alias("rain_agreement")))


def weather_forecast_skill(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Score how closely earlier forecasts tracked the final one, and write the scores as
    a table with one partition per forecast date."""
    target = target or work_dir(spark, "forecast_skill")
    scores = forecast_skill(clean_weather(_docs(spark, source_dir), run_clock(spark), extra=["fetch_id", "fetched_at", "position"]))
    (scores.repartition("forecast_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("forecast_date").parquet(target))
    return spark.read.schema(scores.schema).parquet(target).select(*scores.columns)


# --- places and time zones -------------------------------------------------------

def _distinct_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    # Rows sharing a fetch_id are copies of one document.
    return _docs(spark, source_dir).select("fetch_id", "city", "latitude", "longitude").dropDuplicates(["fetch_id"])


def doc_location_match(spark: SparkSession, source_dir: str, max_km: float = 25.0) -> DataFrame:
    """Distance of each document's grid point from its registered location, flagging
    documents more than ``max_km`` away (null when the city is not registered)."""
    locs = read_raw(spark, source_dir, "locations").select(
        "city", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return (_distinct_docs(spark, source_dir).join(locs, "city", "left")
            .select("fetch_id", "city", d.alias("distance_km"), (d > max_km).alias("far")))


def nearest_location(spark: SparkSession, source_dir: str, cell_degrees: float = 2.0) -> DataFrame:
    """Nearest active registered location of every document, and whether it is the
    city the document's path names.

    Candidates come from a grid of ``cell_degrees`` cells around the document's
    point; each ring of cells searched guarantees a minimum distance, so the
    search widens only for documents whose nearest candidate could still be
    beaten by a place outside the searched rings. The result is exact.
    """
    from feedlake.operators.spatial import nearest_neighbour

    locs = (read_raw(spark, source_dir, "locations").where(F.col("active"))
            .select(F.col("city").alias("cand"), F.col("latitude").alias("c_lat"),
                    F.col("longitude").alias("c_lon")))
    docs = _distinct_docs(spark, source_dir)
    best = nearest_neighbour(docs, locs, "fetch_id", ("latitude", "longitude"), "cand",
                             ("c_lat", "c_lon"), cell_degrees)
    return (best.join(docs.select("fetch_id", "city"), "fetch_id")
            .select("fetch_id", F.col("cand").alias("nearest_city"), "distance_km",
                    (F.col("cand") == F.col("city")).alias("matches_tag")))


def dst_wall_clock_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned forecast hours that do not exist (``gap``) or occur twice
    (``overlap``) in their place's time zone."""
    hours = clean_weather(_docs(spark, source_dir), run_clock(spark)).select("city", "timezone", "forecast_hour")
    # Each hour of a zone is tested once. Its time is taken from the aggregate, or else Spark
    # would test every forecast before it groups them.
    clocks = hours.groupBy("timezone", "forecast_hour").agg(F.max("forecast_hour").alias("wall"))
    kinds = clocks.select("timezone", "forecast_hour", wall_clock_kind(F.col("wall"), F.col("timezone")).alias("kind"))
    # A zone has a few such hours a year, so they fit in every task.
    changes = F.broadcast(kinds.where(F.col("kind").isNotNull()))
    return hours.join(changes, ["timezone", "forecast_hour"]).select("city", "timezone", "forecast_hour", "kind").distinct()


def forecast_hour_utc(spark: SparkSession, source_dir: str) -> DataFrame:
    """The UTC instant of every distinct (time zone, wall-clock forecast hour)."""
    pairs = clean_weather(_docs(spark, source_dir), run_clock(spark)).select(
        "timezone", "forecast_hour").distinct()
    return pairs.select("timezone", "forecast_hour",
                        wall_clock_to_utc(F.col("forecast_hour"), F.col("timezone")).alias("forecast_utc"))


def location_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region of every registered city: its country (trimmed) matched exactly to the
    cleaned country names (trimmed), taking the region of the latest day, ties by
    the smallest region text."""
    from feedlake.functions.arrays import strip_space
    from feedlake.plans.countries import cleaned_countries

    c = cleaned_countries(spark, source_dir).select(
        strip_space(F.col("country_name")).alias("_k"), "ingestion_date", "region")
    latest = c.groupBy("_k").agg(F.max("ingestion_date").alias("_d"))
    regions = (c.join(latest, "_k").where(F.col("ingestion_date") == F.col("_d"))
               .groupBy("_k").agg(F.min("region").alias("region")))
    locs = read_raw(spark, source_dir, "locations").select("city", strip_space(F.col("country")).alias("_k"))
    return locs.join(regions, "_k", "left").select("city", "region")


def weather_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean current-forecast temperature per world region and forecast date, with the
    cities and hours behind it; cities without a matching country go to
    ``unknown``."""
    regions = location_regions(spark, source_dir)
    cur = _current(spark, source_dir).join(regions, "city", "left")
    region = F.coalesce(F.col("region"), F.lit("unknown"))
    return (cur.groupBy(region.alias("region"), F.to_date("forecast_hour").alias("forecast_date"))
            .agg(F.countDistinct("city").alias("cities"), F.count(F.lit(1)).alias("hours"),
                 F.avg(F.col("temp_c").cast("double")).alias("avg_temp_c")))


def forecast_hour_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hourly position of every forecast document, zipped from the parallel
    arrays and typed, before any rule is applied (kept and rejected alike)."""
    return forecast_positions(_docs(spark, source_dir))
