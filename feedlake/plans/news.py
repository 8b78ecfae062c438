"""News articles: cleaning and article analytics.

A news response envelope holds a page of articles in ``results``. Cleaning emits
one row per article, keeps articles with a usable title and description that are
not paywalled or flagged as duplicates by the feed, and flattens the country,
category and keyword lists to text. Nothing is de-duplicated: an article id that
recurs in several pages stays in every page.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions import join_list, normalised_elements, parse_utc_pattern
from feedlake.operators.latest import latest_by_key
from feedlake.operators.reshape import explode_records
from feedlake.operators.rules import excludes, first_failing, is_false, longer_than, required
from feedlake.plans.common import stamp, write_snapshot
from feedlake.schemas import CLEAN_NEWS
from feedlake.session import run_clock, work_dir
from feedlake.sources.merge import key_bucket, merge_latest
from feedlake.sources.snapshots import write_days
from feedlake.sources.tables import read_raw

#: Text the feed puts in place of a description that needs a paid plan.
PAYWALL_MARKER = "ONLY AVAILABLE"
MIN_TITLE_CHARS = 5


def articles(envelopes: DataFrame) -> DataFrame:
    """One row per element of ``results`` with the envelope's id, day and fetch time
    and the element's 1-based ``position``. Null or empty results give none."""
    return explode_records(envelopes, "results",
                           keep=["response_id", "ingestion_date", "fetched_at"], as_name="a",
                           position="position").select("response_id", "ingestion_date", "fetched_at",
                                                       "position", "a.*")


def keep_article() -> Column:
    """An article is kept when its title has more than five characters, its
    description is present and not paywalled, and the feed did not flag it as a
    duplicate (a missing flag drops it)."""
    return (required(F.col("title")) & longer_than(F.col("title"), MIN_TITLE_CHARS)
            & required(F.col("description")) & excludes(F.col("description"), PAYWALL_MARKER)
            & is_false(F.col("duplicate")))


def drop_reason() -> Column:
    """The first check a dropped article fails."""
    dup = F.col("duplicate")
    return first_failing([
        ("null_title", F.col("title").isNotNull()),
        ("short_title", longer_than(F.col("title"), MIN_TITLE_CHARS)),
        ("null_description", F.col("description").isNotNull()),
        ("paywalled", excludes(F.col("description"), PAYWALL_MARKER)),
        ("flagged_duplicate", dup.isNull() | ~dup),
        ("null_flag", dup.isNotNull()),
    ])


def published_at() -> Column:
    """Publication time: ``pubDate`` read as ``yyyy-MM-dd HH:mm:ss`` in UTC; other text gives null."""
    return parse_utc_pattern(F.col("pubDate"))


def shape_article(extra: Sequence[str] = ()) -> list[Column | str]:
    return [
        "article_id", "title", "description", F.col("link").alias("url"),
        F.col("source_id").alias("source"), "source_name", "source_priority", "language",
        join_list(F.col("country")).alias("country"), join_list(F.col("category")).alias("category"),
        join_list(F.col("keywords")).alias("keywords"),
        published_at().alias("published_at"),
        F.col("duplicate").alias("is_duplicate"), "ingestion_date", "ingested_at", *extra,
    ]


def clean_news(envelopes: DataFrame, at: datetime, extra: Sequence[str] = ()) -> DataFrame:
    """Kept articles in the cleaned column order. ``extra`` carries raw article or
    envelope columns (``response_id``, ``position``, ``fetched_at``, lists)."""
    return stamp(articles(envelopes).where(keep_article()), at).select(*shape_article(extra))


def _envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "news_responses")


def cleaned_articles(spark: SparkSession, source_dir: str, at: datetime | None = None,
                     extra: Sequence[str] = ()) -> DataFrame:
    return clean_news(_envelopes(spark, source_dir), run_clock(spark, at), extra)


def clean_news_job(spark: SparkSession, source_dir: str, at: datetime | None = None,
                   target: str | None = None) -> DataFrame:
    """Clean every news response and write one news snapshot partition per ingestion
    day (replacing only those days); returns the snapshot read back."""
    cleaned = cleaned_articles(spark, source_dir, at)
    target = target or work_dir(spark, "news")
    return write_snapshot(spark, cleaned, target, CLEAN_NEWS, "news", _envelopes(spark, source_dir))


def dropped_articles(envelopes: DataFrame) -> DataFrame:
    """Every article the cleaning drops, with the first rule it broke."""
    return (articles(envelopes).withColumn("reason", drop_reason()).where(F.col("reason").isNotNull())
            .select("response_id", "position", "article_id", "ingestion_date", "reason"))


def news_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every dropped article, with its reason, to a quarantine table
    partitioned by day and return it."""
    target = work_dir(spark, "news_quarantine")
    dropped = dropped_articles(_envelopes(spark, source_dir))
    write_days(dropped, target, name="news_quarantine")
    return spark.read.schema(dropped.schema).parquet(target).select(
        "response_id", "position", "article_id",
        F.date_format(F.col("ingestion_date").cast("date"), "yyyy-MM-dd").alias("ingestion_date"), "reason")


# --- counts ---------------------------------------------------------------------------

def news_source_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned articles and distinct article ids per source and day."""
    return cleaned_articles(spark, source_dir).groupBy("source", "ingestion_date").agg(
        F.count(F.lit(1)).alias("articles"), F.countDistinct("article_id").alias("distinct_articles"))


def approx_distinct_articles(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Cleaned articles and an estimate of distinct article ids per source and day.

    The estimate is a HyperLogLog++ sketch with relative standard deviation
    ``rsd``; its state is a few kilobytes per group however many ids it sees.
    """
    return cleaned_articles(spark, source_dir).groupBy("source", "ingestion_date").agg(
        F.count(F.lit(1)).alias("articles"),
        F.approx_count_distinct("article_id", rsd).cast("double").alias("distinct_estimate"))


def keyword_occurrences(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per kept article row and each distinct normalised keyword it lists."""
    arts = articles(_envelopes(spark, source_dir)).where(keep_article())
    return arts.select("ingestion_date", F.explode(normalised_elements(F.col("keywords"))).alias("keyword"))


def keyword_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return keyword_occurrences(spark, source_dir).groupBy("ingestion_date", "keyword").agg(
        F.count(F.lit(1)).alias("articles"))


def news_keyword_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, how many kept articles carry each keyword (trimmed, lower-cased)."""
    return keyword_daily(spark, source_dir)


def news_keyword_trending(spark: SparkSession, source_dir: str, factor: float = 3.0,
                          min_articles: int = 10, days: int = 7, start: str = "2026-03-08") -> DataFrame:
    """Keywords whose daily article count reaches ``factor`` times their average over
    the previous ``days`` calendar days (absent days count as zero), from the
    day ``start`` on."""
    daily = keyword_daily(spark, source_dir)
    day_no = F.unix_date(F.to_date("ingestion_date"))
    w = Window.partitionBy("keyword").orderBy(day_no).rangeBetween(-days, -1)
    baseline = F.coalesce(F.sum("articles").over(w), F.lit(0)) / float(days)
    since = F.to_date(F.lit(start))
    return (daily.withColumn("baseline", baseline.cast("double"))
            .where((F.to_date("ingestion_date") >= since) & (F.col("articles") >= min_articles)
                   & (F.col("articles") >= factor * F.col("baseline")))
            .select("ingestion_date", "keyword", "articles", "baseline"))


def news_category_country_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept articles per (category, country) pair over the whole history, each article
    row counting once per distinct pair it lists."""
    arts = articles(_envelopes(spark, source_dir)).where(keep_article())
    cats, ctrs = normalised_elements(F.col("category")), normalised_elements(F.col("country"))
    pairs = F.flatten(F.transform(cats, lambda c: F.transform(ctrs, lambda k: F.struct(c.alias("category"), k.alias("country")))))
    return (arts.select(F.explode(F.array_distinct(pairs)).alias("p"))
            .groupBy("p.category", "p.country").agg(F.count(F.lit(1)).alias("articles")))


def news_publish_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from publication to fetch per source: article count and exact median
    and 95th percentile (linear interpolation)."""
    from feedlake.operators.quantiles import exact_percentiles

    c = cleaned_articles(spark, source_dir, extra=["fetched_at"]).where(F.col("published_at").isNotNull())
    lag = (F.unix_micros("fetched_at") - F.unix_micros("published_at")) / 60_000_000.0
    q = exact_percentiles(c.select("source", lag.alias("lag")), ["source"], "lag", [0.5, 0.95],
                          ["median_lag_min", "p95_lag_min"])
    return q.select("source", F.col("n").alias("articles"), "median_lag_min", "p95_lag_min")


# --- current articles --------------------------------------------------------------------

_LATEST_COLS = ["title", "description", "url", "source", "published_at", "fetched_at", "ingestion_date"]


def latest_articles(cleaned_with_envelope: DataFrame, columns: Sequence[str] = _LATEST_COLS) -> DataFrame:
    """One current version per article id: latest fetch, then larger response id,
    then later position."""
    return latest_by_key(cleaned_with_envelope, ["article_id"],
                         [F.col("fetched_at"), F.col("response_id"), F.col("position")], columns)


def current_articles(spark: SparkSession, source_dir: str, columns: Sequence[str] = _LATEST_COLS) -> DataFrame:
    """The current articles; only their ``columns`` are shuffled."""
    return latest_articles(cleaned_articles(spark, source_dir, extra=["fetched_at", "response_id", "position"]), columns)


def merge_articles(cleaned_with_envelope: DataFrame, target: str, buckets: int = 64) -> DataFrame:
    """Upsert cleaned articles into the current-articles table at ``target``; returns it."""
    rows = cleaned_with_envelope.select("article_id", *_LATEST_COLS, "response_id", "position")
    merged = merge_latest(rows, target, ["article_id"], ["fetched_at", "response_id", "position"], key_bucket(["article_id"], buckets))
    return merged.select("article_id", *_LATEST_COLS)


def news_latest_articles(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Upsert cleaned articles into a current-articles table keyed by article id;
    returns the table."""
    rows = cleaned_articles(spark, source_dir, extra=["fetched_at", "response_id", "position"])
    return merge_articles(rows, target or work_dir(spark, "current_articles"))


# --- regions -----------------------------------------------------------------------------


def news_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept articles per day and world region, matching their country names to the
    country snapshots (trimmed, case-insensitive); articles without a matching
    name count under ``unknown``."""
    from feedlake.plans.countries import country_regions

    regions = country_regions(spark, source_dir)
    env = _envelopes(spark, source_dir)
    # Rows sharing a response_id are copies: count each page once, weighted by copies.
    pages = env.groupBy("response_id").agg(F.count(F.lit(1)).alias("_copies"),
                                           F.first("results").alias("results"),
                                           F.first("ingestion_date").alias("ingestion_date"),
                                           F.first("fetched_at").alias("fetched_at"))
    arts = articles(pages).where(keep_article())
    weights = pages.select("response_id", "_copies")
    names = arts.select("response_id", "position", "ingestion_date",
                        F.explode_outer(normalised_elements(F.col("country"))).alias("name_key"))
    matched = names.join(regions, "name_key", "left").select(
        "response_id", "position", "ingestion_date", F.coalesce("region", F.lit("unknown")).alias("region"))
    has_match = matched.groupBy("response_id", "position").agg(
        F.max((F.col("region") != "unknown").cast("int")).alias("_any"))
    per_article = (matched.join(has_match, ["response_id", "position"])
                   .where((F.col("region") != "unknown") | (F.col("_any") == 0))
                   .select("response_id", "position", "ingestion_date", "region").distinct())
    return (per_article.join(weights, "response_id").groupBy("ingestion_date", "region")
            .agg(F.sum("_copies").alias("articles")))


# --- sketches --------------------------------------------------------------------------

def approx_top_keywords(spark: SparkSession, source_dir: str, support: float = 0.01,
                        tolerance: float = 0.005, tracked: int = 10_000) -> DataFrame:
    """Each day's heavy-hitter keywords in one pass with bounded error.

    With ``n`` keyword occurrences in a day, every keyword seen at least
    ``support * n`` times is listed, none seen fewer than ``(support - tolerance) * n``
    times is, and each estimate is within ``tolerance * n`` of the true count. A
    sketch that tracks ``tracked`` keywords errs by less than ``3.5 / tracked * n``, which
    must not exceed ``tolerance / 2``.
    """
    if 3.5 / tracked > tolerance / 2:
        raise ValueError("too few tracked keywords for the tolerance")
    most = math.ceil(1 / (support - tolerance))  # no more keywords than this can be that frequent
    days = keyword_occurrences(spark, source_dir).groupBy("ingestion_date").agg(
        F.expr(f"approx_top_k(keyword, {most}, {tracked})").alias("top"), F.count("keyword").alias("n"))
    # Listed when the estimate clears the midpoint of the two support levels.
    return (days.select("ingestion_date", "n", F.inline("top").alias("keyword", "c"))
            .where(F.col("c") >= (support - tolerance / 2) * F.col("n"))
            .select("ingestion_date", "keyword", F.col("c").cast("double").alias("count_estimate")))


# --- near-duplicate titles ---------------------------------------------------------------

JACCARD_THRESHOLD = 0.8
MIN_TITLE_WORDS = 3


def _title_sets(spark: SparkSession, source_dir: str):
    from feedlake.operators.similarity import distinct_sets, word_set

    titles = current_articles(spark, source_dir, ["title"]).select("article_id", word_set(F.col("title")).alias("words"))
    sets, members = distinct_sets(titles.cache(), "article_id", "words", MIN_TITLE_WORDS)
    return sets.cache(), members.cache()


def news_near_duplicates(spark: SparkSession, source_dir: str, bands: int = 20, rows: int = 6) -> DataFrame:
    """Pairs of different current articles whose titles are near copies (word-set
    Jaccard >= 0.8), found with MinHash banding: a true pair is missed with
    probability ``(1 - 0.8**rows) ** bands`` (0.2% by default) and every reported
    pair is verified exactly."""
    from feedlake.operators.similarity import document_pairs, minhash_candidates, verified_set_pairs

    sets, members = _title_sets(spark, source_dir)
    pairs = verified_set_pairs(sets, minhash_candidates(sets, JACCARD_THRESHOLD, bands, rows), JACCARD_THRESHOLD)
    return document_pairs(members, pairs).select(
        F.col("id_a").alias("article_id_a"), F.col("id_b").alias("article_id_b"), "jaccard")


def news_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of current articles connected by near-copy titles (every pair with
    Jaccard >= 0.8, found exactly by prefix filtering), each labelled with its
    smallest article id. Components are computed on distinct titles, so copies of
    one title never multiply the work."""
    from feedlake.operators.components import connected_components
    from feedlake.operators.similarity import prefix_candidates, verified_set_pairs

    sets, members = _title_sets(spark, source_dir)
    edges = verified_set_pairs(sets, prefix_candidates(sets, JACCARD_THRESHOLD), JACCARD_THRESHOLD)
    nodes = members.groupBy(F.col("sid").alias("node")).agg(F.min("id").alias("label"),
                                                            F.count(F.lit(1)).alias("_n"))
    labels = connected_components(nodes.select("node", "label"),
                                  edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    sized = labels.join(nodes.select("node", "_n"), "node")
    sizes = sized.groupBy("label").agg(F.sum("_n").alias("size"))
    return (members.join(labels.withColumnRenamed("node", "sid"), "sid").join(sizes, "label")
            .where(F.col("size") >= 2)
            .select(F.col("id").alias("article_id"), F.col("label").alias("cluster_id"), "size"))


def article_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every element of every response's ``results`` as one row with its envelope id,
    day and 1-based position, before any rule is applied."""
    return articles(_envelopes(spark, source_dir)).select(
        "response_id", "position", "article_id", "title", "description", "pubDate", "source_id",
        "duplicate", "ingestion_date")
