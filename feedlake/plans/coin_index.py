"""The large-coin market as one index, and coins' risk against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.plans.crypto import cleaned_quotes, daily_ohlc, top_coins

#: Days of common history from which a sensitivity to the market is given.
LEAST_DAYS = 10


def market_index(listed: DataFrame, closes: DataFrame) -> DataFrame:
    """Index of the coins ``listed`` each day, weighted by market cap and rebalanced daily.

    ``listed`` has ``ingestion_date``, ``coin_id`` and ``market_cap``; ``closes`` has ``coin_id``,
    ``ingestion_date`` and ``close``. The level begins at 100 and grows from listed day to listed
    day by the weighted mean growth of the coins listed on the day before, also across a gap.
    Coins without a price on both days don't count.
    """
    order = Window.orderBy("ingestion_date")  # One row per day.
    days = listed.select("ingestion_date").distinct().select("ingestion_date", F.lag("ingestion_date").over(order).alias("before"))
    price = closes.select("coin_id", "ingestion_date", F.col("close").cast("double").alias("close")).where("close > 0")
    then = (listed.where("market_cap > 0").join(price, ["coin_id", "ingestion_date"])
            .select("coin_id", F.col("ingestion_date").alias("before"), F.col("market_cap").cast("double").alias("weight"), F.col("close").alias("old")))
    held = then.join(days, "before").join(price, ["coin_id", "ingestion_date"])
    growth = held.groupBy("ingestion_date").agg(
        (F.sum(F.col("weight") * F.col("close") / F.col("old")) / F.sum("weight")).alias("growth"), F.count(F.lit(1)).alias("held"))
    known = listed.select("coin_id", F.col("ingestion_date").alias("before")).distinct()
    entered = (listed.join(days, "ingestion_date").join(known, ["coin_id", "before"], "left_anti")
               .groupBy("ingestion_date").agg(F.countDistinct("coin_id").alias("entered")))
    later = F.col("before").isNotNull()
    steps = days.join(growth, "ingestion_date", "left").join(entered, "ingestion_date", "left").select(
        "ingestion_date", F.when(later, F.coalesce("growth", F.lit(1.0))).alias("growth"),
        F.when(later, F.coalesce("held", F.lit(0))).alias("held"), F.when(later, F.coalesce("entered", F.lit(0))).alias("entered"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    level = F.aggregate(F.collect_list("growth").over(so_far), F.lit(100.0), lambda total, g: total * g)
    return steps.select("ingestion_date", level.alias("index_level"), "growth", "held", "entered")


def coin_market_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily index of the ten largest coins."""
    cleaned = cleaned_quotes(spark, source_dir)
    return market_index(top_coins(cleaned), daily_ohlc(cleaned))


def coin_risk(closes: DataFrame, index: DataFrame) -> DataFrame:
    """Return, volatility, deepest fall and market sensitivity of each coin over its daily ``closes``.

    Daily returns need a close on the calendar day before, and the sensitivity also needs the
    ``index`` on both days.
    """
    price = F.col("close")
    usable = closes.select("coin_id", "ingestion_date", price.cast("double").alias("close")).where((price > 0) & (price < float("inf")))
    day_before = lambda c: F.date_sub(F.to_date(c), 1).cast("string")
    own = Window.partitionBy("coin_id").orderBy("ingestion_date")
    # The latest of equally high days comes last in the order of (close, day).
    peak = F.max(F.struct("close", "ingestion_date")).over(own.rowsBetween(Window.unboundedPreceding, 0))
    lagged = usable.select("*", peak.alias("peak"), F.lag("close").over(own).alias("old"), F.lag("ingestion_date").over(own).alias("before"))
    ret = F.when(F.col("before") == day_before("ingestion_date"), F.log(F.col("close") / F.col("old")))
    market = index.select("ingestion_date", F.log("growth").alias("market")).join(
        index.select(F.date_add(F.to_date("ingestion_date"), 1).cast("string").alias("ingestion_date")), "ingestion_date")
    rows = lagged.withColumn("ret", ret).join(market, "ingestion_date", "left")
    both = F.col("ret").isNotNull() & F.col("market").isNotNull()
    fall = F.struct((F.col("close") / F.col("peak.close")).alias("left"), F.col("ingestion_date").alias("trough"), F.col("peak.ingestion_date").alias("peak"))
    first, last = (f(F.struct("ingestion_date", "close")) for f in (F.min, F.max))
    return rows.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("days"), (last["close"] / first["close"] - 1).alias("total_return"), F.stddev_samp("ret").alias("volatility"),
        F.min(fall).alias("fall"), F.when(F.count_if(both) >= LEAST_DAYS, F.regr_slope("ret", "market")).alias("beta"),
    ).select("coin_id", "days", "total_return", "volatility", (1 - F.col("fall.left")).alias("max_drawdown"),
             F.col("fall.peak").alias("peak_day"), F.col("fall.trough").alias("trough_day"), "beta")


def coin_risk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk figures of every coin over the whole history."""
    return coin_risk(daily_ohlc(cleaned_quotes(spark, source_dir)), coin_market_index(spark, source_dir))
