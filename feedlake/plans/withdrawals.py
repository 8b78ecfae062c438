"""Taking back articles that the feed flags as duplicates only after they were published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.latest import latest_by_key
from feedlake.plans.incremental import refresh_dataset
from feedlake.plans.news import articles
from feedlake.schemas import CLEAN_NEWS
from feedlake.session import run_clock, work_dir
from feedlake.sources.serving import Sink, TableSink
from feedlake.sources.snapshots import DAY_COL, read_days, write_days
from feedlake.sources.tables import read_raw


def withdrawn_articles(envelopes: DataFrame) -> DataFrame:
    """``article_id`` of articles whose latest element in any response is flagged as a duplicate."""
    elements = articles(envelopes).where(F.col("article_id").isNotNull())
    latest = latest_by_key(elements, ["article_id"], [F.col("fetched_at"), F.col("response_id"), F.col("position")], ["duplicate"])
    return latest.where("duplicate").select("article_id")


def withdraw_articles(spark: SparkSession, withdrawn: DataFrame, snapshot: str, sink: Sink) -> DataFrame:
    """Remove all rows of the ``withdrawn`` articles from the news snapshots and the serving table.

    Only days that hold such rows are rewritten. Returns for every day ``rows_before``,
    ``withdrawn_rows``, ``rows_after`` and ``withdrawn_articles``.
    """
    rows = read_days(spark, snapshot, CLEAN_NEWS)
    marked = rows.select(DAY_COL, "article_id").join(withdrawn.withColumn("gone", F.lit(True)), "article_id", "left")
    # One row per day, fixed before the snapshots change.
    report = marked.groupBy(DAY_COL).agg(
        F.count(F.lit(1)).alias("rows_before"), F.count("gone").alias("withdrawn_rows"), F.count_if(F.col("gone").isNull()).alias("rows_after"),
        F.countDistinct(F.when(F.col("gone"), F.col("article_id"))).alias("withdrawn_articles")).collect()
    days = [r[DAY_COL] for r in report if r["withdrawn_rows"]]
    if days:
        changed = F.col(DAY_COL).isin(days)
        served = sink.read(spark, "news").where(changed).join(withdrawn, "article_id", "left_anti")
        sink.replace_days(served.select(*sink.read(spark, "news").columns), "news", days)
        write_days(rows.where(changed).join(withdrawn, "article_id", "left_anti").select(*rows.columns), snapshot, days, name="news_withdrawals")
    return spark.createDataFrame(report, f"{DAY_COL} string, rows_before bigint, withdrawn_rows bigint, rows_after bigint, withdrawn_articles bigint")


def withdraw_flagged_articles(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bring the news snapshots and serving table under ``root`` up to date and take flagged articles back.

    The list of withdrawn articles is written to ``root``/withdrawn.
    """
    root = root or work_dir(spark, "withdrawals")
    raw, sink = read_raw(spark, source_dir, "news_responses"), TableSink(f"{root}/serving")
    refresh_dataset("news", raw, root, sink, run_clock(spark))
    withdrawn = withdrawn_articles(raw)
    withdrawn.write.mode("overwrite").parquet(f"{root}/withdrawn")
    return withdraw_articles(spark, spark.read.schema(withdrawn.schema).parquet(f"{root}/withdrawn"), f"{root}/cleaned/news", sink)
