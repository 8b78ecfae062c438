"""Which news sources break stories, and which pick them up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.quantiles import exact_percentiles
from feedlake.plans.news import current_articles, news_duplicate_clusters
from feedlake.session import work_dir


def source_pickup(articles: DataFrame, stories: DataFrame) -> DataFrame:
    """Per leading and following source: stories they share and the median delay in minutes.

    ``articles`` has ``article_id``, ``source`` and ``published_at``; ``stories`` maps ``article_id``
    to ``cluster_id``. A source joins a story with its earliest article there. The first to join
    leads (of several the smallest name), and each other source follows it once.
    """
    known = articles.where("source IS NOT NULL AND published_at IS NOT NULL")
    joined = known.join(stories, "article_id").groupBy("cluster_id", "source").agg(F.min("published_at").alias("at"))
    leaders = joined.groupBy("cluster_id").agg(F.min(F.struct("at", "source")).alias("first"))
    delay = (F.unix_micros("at") - F.unix_micros("first.at")) / 60_000_000
    pairs = joined.join(leaders, "cluster_id").where("source != first.source").select(
        F.col("first.source").alias("leader"), F.col("source").alias("follower"), delay.alias("delay"))
    return exact_percentiles(pairs, ["leader", "follower"], "delay", [0.5], ["median_delay_min"]).select(
        "leader", "follower", F.col("n").alias("stories"), "median_delay_min")


def news_source_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leading and following sources over the clusters of near-copy titles.

    The clustered articles are stored first, since the report reads them several times.
    """
    told = (current_articles(spark, source_dir, ["source", "published_at"])
            .join(news_duplicate_clusters(spark, source_dir).select("article_id", "cluster_id"), "article_id"))
    target = work_dir(spark, "stories")
    told.write.parquet(target)
    told = spark.read.schema(told.schema).parquet(target)
    return source_pickup(told.drop("cluster_id"), told.select("article_id", "cluster_id"))
