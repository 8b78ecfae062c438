"""Streaming jobs: the input lands in three day-ordered batches with a restart from
the checkpoint after each, and the final tables must equal the batch results."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from table_checks import AT, data_dir
from feedlake.plans import crypto, news, weather
from feedlake.schemas import CLEAN_NEWS
from feedlake.session import work_dir
from feedlake.sources.snapshots import read_days
from feedlake.sources.tables import read_raw
from feedlake.streaming import jobs

CUTS = ["2026-03-20", "2026-04-10"]


def _landings(spark, src, name):
    """Yield a landing folder after each of three batches of ``name`` lands in it."""
    raw = read_raw(spark, src, name)
    folder = work_dir(spark, f"landing-{name}")
    bounds = [None, *CUTS, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = raw
        if lo:
            part = part.where(F.col("ingestion_date") >= lo)
        if hi:
            part = part.where(F.col("ingestion_date") < hi)
        part.write.mode("append").parquet(folder)
        yield folder


def _rows(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


def test_stream_clean_news_equals_batch(spark):
    src = data_dir("sf0.01")
    root = work_dir(spark, "st-news")
    for folder in _landings(spark, src, "news_responses"):
        jobs.clean_news_stream(spark, folder, f"{root}/snap", f"{root}/cp", at=AT, files_per_batch=1)
    got = read_days(spark, f"{root}/snap", CLEAN_NEWS)
    assert _rows(got) == _rows(news.cleaned_articles(spark, src, AT).select(*CLEAN_NEWS.fieldNames()))


def test_stream_weather_upsert_equals_latest(spark):
    src = data_dir("odd")
    root = work_dir(spark, "st-weather")
    for folder in _landings(spark, src, "forecast_docs"):
        jobs.weather_upsert_stream(spark, folder, f"{root}/cur", f"{root}/cp", at=AT, files_per_batch=1)
    got = spark.read.parquet(f"{root}/cur").drop("part")
    want = weather.latest_forecast(weather.cleaned_hours(spark, src, AT)).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_stream_bars_count_every_quote(spark):
    src = data_dir("odd")
    root = work_dir(spark, "st-bars")
    for folder in _landings(spark, src, "coin_quotes"):
        jobs.coin_bars_stream(spark, folder, f"{root}/bars", f"{root}/cp", at=AT, files_per_batch=1)
    got = spark.read.parquet(f"{root}/bars").select("coin_id", "window_start", "open", "high", "low", "close", "quotes")
    q = crypto.cleaned_quotes(spark, src, AT).withColumn("window_start", F.window("last_updated", "1 hour").start)
    want = crypto.ohlc(q, ["coin_id", "window_start"])
    assert _rows(got) == _rows(want)


def test_stream_dedup_passes_each_row_once(spark):
    src = data_dir("odd")
    root = work_dir(spark, "st-dedup")
    for folder in _landings(spark, src, "coin_quotes"):
        jobs.quote_dedup_stream(spark, folder, f"{root}/out", f"{root}/cp", files_per_batch=1)
    got = spark.read.parquet(f"{root}/out")
    assert got.count() == read_raw(spark, src, "coin_quotes").distinct().count()
    assert got.distinct().count() == got.count()


def test_stream_arrivals_final_counts(spark):
    src = data_dir("odd")
    root = work_dir(spark, "st-arrivals")
    for folder in _landings(spark, src, "landed_objects"):
        jobs.arrival_monitor_stream(spark, folder, f"{root}/c", f"{root}/cp", files_per_batch=1)
    got = {(r[0], r[1]): tuple(r[2:]) for r in spark.read.parquet(f"{root}/c").collect()}
    raw = read_raw(spark, src, "landed_objects").collect()
    want = {}
    for r in raw:
        k = (r["source"], r["ingestion_date"])
        n, b, e, late = want.get(k, (0, 0, 0, 0))
        is_late = r["landed_at"].date().isoformat() > r["ingestion_date"]
        want[k] = (n + 1, b + r["size_bytes"], e + (r["size_bytes"] == 0), late + is_late)
    assert got == want


def test_stream_keyword_windows_equals_batch(spark):
    src = data_dir("sf0.01")
    root = work_dir(spark, "st-kw")
    for folder in _landings(spark, src, "news_responses"):
        jobs.keyword_windows_stream(spark, folder, f"{root}/w", f"{root}/cp", files_per_batch=1)
    got = spark.read.parquet(f"{root}/w").select("window_start", "keyword", "articles")
    env = read_raw(spark, src, "news_responses")
    a = news.articles(env).where(news.keep_article())
    words = a.select(news.published_at().alias("p"),
                     F.explode(F.array_distinct(F.filter(F.transform("keywords", lambda x: F.lower(F.regexp_replace(x, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))), lambda x: x.isNotNull() & (F.length(x) > 0)))).alias("keyword")).where(F.col("p").isNotNull())
    want = words.groupBy(F.window("p", "6 hours", "1 hour").start.alias("window_start"), "keyword").agg(F.count(F.lit(1)).alias("articles"))
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("job, table", [
    (jobs.stream_arrival_monitor, "landed_objects"),
    (jobs.stream_coin_hourly_bars, "coin_quotes"),
    (jobs.stream_quote_dedup, "coin_quotes"),
    (partial(jobs.stream_keyword_windows, min_articles=1), "news_responses"),
    (jobs.stream_clean_news, "news_responses"),
    (jobs.stream_weather_upsert, "forecast_docs"),
])
def test_streams_read_a_table_stored_in_many_files(spark, tmp_path, job, table):
    read_raw(spark, data_dir("sf0.001"), table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    want = job(spark, data_dir("sf0.001"))
    assert not want.isEmpty() and _rows(job(spark, str(tmp_path))) == _rows(want)
