"""Structured Streaming jobs over the raw feeds.

Each job reads a raw table as a file stream, applies the same transforms as the
batch jobs, and keeps its progress in a checkpoint, so a stopped job resumes where
it left off. ``available_now`` runs process everything present and stop, which is
how a scheduled incremental run works; without it a job keeps running.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import normalised_elements, utc_date
from feedlake.plans import crypto, news, weather
from feedlake.schemas import CLEAN_NEWS, RAW_TABLES
from feedlake.session import run_clock, work_dir
from feedlake.sources.merge import merge_latest
from feedlake.sources.snapshots import read_days
from feedlake.sources.tables import table_path


def raw_stream(spark: SparkSession, folder: str, name: str, files: str | None = None,
               files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of raw table ``name`` found in ``folder``.

    ``folder`` may be a path pattern. ``files`` is a file-name pattern (default: every
    ``*.parquet`` file); new files that land in the folder are picked up by later
    micro-batches.
    """
    reader = spark.readStream.schema(RAW_TABLES[name]).option("pathGlobFilter", files or "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stored_raw(source_dir: str, name: str) -> str:
    """A path to stream raw table ``name`` from, be it stored as one file or as a folder of files.

    A stream can't start from the path of a single file, but it can from a pattern that
    matches nothing else.
    """
    return table_path(source_dir, f"{{{name}}}")


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def clean_news_stream(spark: SparkSession, source: str, snapshot: str, checkpoint: str,
                      at: datetime | None = None, files: str | None = None, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Clean news responses as they land and append them to day snapshots; the file
    sink's commit log makes each micro-batch land exactly once."""
    cleaned = news.clean_news(raw_stream(spark, source, "news_responses", files, files_per_batch), run_clock(spark, at))
    writer = (cleaned.select(*CLEAN_NEWS.fieldNames()).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).partitionBy("ingestion_date")
              .outputMode("append").option("path", snapshot))
    return _run(writer, available_now)


def stream_clean_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream every news response into the cleaned snapshot table and read it back."""
    root = work_dir(spark, "stream_news")
    clean_news_stream(spark, stored_raw(source_dir, "news_responses"), f"{root}/snapshot", f"{root}/_checkpoint")
    return read_days(spark, f"{root}/snapshot", CLEAN_NEWS)


def weather_upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          at: datetime | None = None, files: str | None = None, files_per_batch: int | None = None,
                          available_now: bool = True):
    """Clean each micro-batch of forecast documents and merge it into the current
    forecast table keyed by city and hour; a later document (fetched_at, then
    fetch_id) replaces an earlier one, and a late document never overwrites a newer
    one."""
    at = run_clock(spark, at)

    def merge(batch: DataFrame, batch_id: int) -> None:
        weather.merge_forecasts(weather.clean_weather(batch, at, extra=["fetch_id", "fetched_at"]), table)

    writer = (raw_stream(spark, source, "forecast_docs", files, files_per_batch).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def stream_weather_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream forecast documents into the current forecast table and read it."""
    root = work_dir(spark, "stream_weather")
    weather_upsert_stream(spark, stored_raw(source_dir, "forecast_docs"), f"{root}/current", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/current").select("city", "forecast_hour", *weather.LATEST_COLS)


def coin_bars_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                     at: datetime | None = None, files: str | None = None, files_per_batch: int | None = None,
                     available_now: bool = True, late_limit: str | None = None):
    """Hourly open/high/low/close bars per coin over quote time. Without
    ``late_limit`` every quote counts however late it arrives (window state is kept
    for every hour); with it, Spark drops state older than that watermark."""
    quotes = crypto.clean_crypto(raw_stream(spark, source, "coin_quotes", files, files_per_batch), run_clock(spark, at))
    quotes = quotes.where(F.col("last_updated").isNotNull())
    if late_limit:
        quotes = quotes.withWatermark("last_updated", late_limit)
    bars = crypto.ohlc(quotes.withColumn("w", F.window("last_updated", "1 hour")), ["coin_id", "w"])
    bars = bars.select("coin_id", F.col("w.start").alias("window_start"), "open", "high", "low", "close", "quotes")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Update mode emits the whole aggregate of each changed bar; more quotes means newer.
        merge_latest(batch, table, ["coin_id", "window_start"], ["quotes"], utc_date(F.col("window_start")).cast("string"))

    writer = (bars.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def stream_coin_hourly_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream coin quotes into hourly bars and read the bar table."""
    root = work_dir(spark, "stream_bars")
    coin_bars_stream(spark, stored_raw(source_dir, "coin_quotes"), f"{root}/bars", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/bars").select(
        "coin_id", "window_start", "open", "high", "low", "close", "quotes")


def arrival_monitor_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           files: str | None = None, files_per_batch: int | None = None,
                           available_now: bool = True):
    """Running counts of landed objects per source and day: objects, bytes, empty
    payloads and late landings (landed on a later UTC day)."""
    objects = raw_stream(spark, source, "landed_objects", files, files_per_batch)
    late = utc_date(F.col("landed_at")) > F.to_date("ingestion_date")
    counts = objects.groupBy("source", "ingestion_date").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes"),
        F.count(F.when(F.col("size_bytes") == 0, 1)).alias("empty"), F.count(F.when(late, 1)).alias("late"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(lambda b, _: b.write.mode("overwrite").parquet(table))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def stream_arrival_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_dir(spark, "stream_arrivals")
    arrival_monitor_stream(spark, stored_raw(source_dir, "landed_objects"), f"{root}/counts", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/counts")


def keyword_windows_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           files: str | None = None, files_per_batch: int | None = None,
                           available_now: bool = True):
    """Keyword counts of kept articles in six-hour windows of publication time that
    slide by one hour."""
    env = raw_stream(spark, source, "news_responses", files, files_per_batch)
    arts = news.articles(env).where(news.keep_article())
    published = news.published_at()
    words = arts.select(published.alias("published_at"),
                        F.explode(normalised_elements(F.col("keywords"))).alias("keyword")).where(
        F.col("published_at").isNotNull())
    counts = words.groupBy(F.window("published_at", "6 hours", "1 hour").start.alias("window_start"),
                           "keyword").agg(F.count(F.lit(1)).alias("articles"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table, ["window_start", "keyword"], ["articles"], utc_date(F.col("window_start")).cast("string"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def stream_keyword_windows(spark: SparkSession, source_dir: str, min_articles: int = 5) -> DataFrame:
    root = work_dir(spark, "stream_keywords")
    keyword_windows_stream(spark, stored_raw(source_dir, "news_responses"), f"{root}/windows", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/windows").where(F.col("articles") >= min_articles).select("window_start", "keyword", "articles")


def quote_dedup_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files: str | None = None, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Pass each distinct raw quote row once; the seen rows are the stream's state."""
    quotes = raw_stream(spark, source, "coin_quotes", files, files_per_batch)
    writer = (quotes.dropDuplicates().writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def stream_quote_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_dir(spark, "stream_dedup")
    quote_dedup_stream(spark, stored_raw(source_dir, "coin_quotes"), f"{root}/quotes", f"{root}/_checkpoint")
    return spark.read.schema(RAW_TABLES["coin_quotes"]).parquet(f"{root}/quotes").select(
        "id", "current_price", "last_updated", "ingestion_date", "fetched_at", "landed_at")
