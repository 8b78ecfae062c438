"""Coin markets: cleaning and market analytics.

Each raw row is one coin's market quote from one fetch. Cleaning types the quote
(prices narrowed to float32, volumes truncated to integers, ISO-8601 text read as
timestamps), keeps priced coins with an id, and rounds prices after the filter, so
a tiny positive price is kept and stored as 0.0.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions import parse_instant, round_half_up, to_float, truncate_to_long, utc_date
from feedlake.functions.casts import utc_hour_floor
from feedlake.operators.latest import latest_by_key
from feedlake.operators.rules import lower_bound, required
from feedlake.operators.topk import top_k
from feedlake.plans.common import stamp, write_snapshot
from feedlake.schemas import CLEAN_CRYPTO
from feedlake.session import run_clock, work_dir
from feedlake.sources.merge import key_bucket, merge_history, merge_latest
from feedlake.sources.tables import read_raw

_FLOATS = ["high_24h", "low_24h", "price_change_24h", "circulating_supply", "total_supply",
           "max_supply", "ath", "ath_change_percentage"]


def typed_quotes(quotes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Quotes renamed and typed to the cleaned columns, not yet filtered or rounded."""
    return quotes.select(
        F.col("id").alias("coin_id"), "symbol", "name",
        to_float(F.col("current_price")).alias("price_usd"),
        F.col("market_cap"), F.col("market_cap_rank").alias("rank"),
        truncate_to_long(F.col("total_volume")).alias("volume_24h"),
        *[to_float(F.col(c)).alias(c) for c in _FLOATS[:3]],
        to_float(F.col("price_change_percentage_24h")).alias("price_change_24h_pct"),
        *[to_float(F.col(c)).alias(c) for c in _FLOATS[3:]],
        parse_instant(F.col("ath_date")).alias("ath_date"),
        parse_instant(F.col("last_updated")).alias("last_updated"),
        to_float(F.col("roi.percentage")).alias("roi_pct"),
        "ingestion_date", *extra,
    )


def keep_quote() -> Column:
    """A quote is kept when it names a coin and its float price is positive."""
    return required(F.col("coin_id")) & lower_bound(F.col("price_usd"), 0, inclusive=False)


def clean_crypto(quotes: DataFrame, at: datetime, extra: Sequence[str] = ()) -> DataFrame:
    """Typed, filtered and rounded quotes in the cleaned column order."""
    kept = typed_quotes(quotes, extra).where(keep_quote())
    rounded = (kept.withColumn("price_usd", round_half_up(F.col("price_usd"), 4))
               .withColumn("price_change_24h_pct", round_half_up(F.col("price_change_24h_pct"), 2))
               .withColumn("ath_change_percentage", round_half_up(F.col("ath_change_percentage"), 2)))
    return stamp(rounded, at).select(*CLEAN_CRYPTO.fieldNames(), *extra)


def _quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "coin_quotes")


def cleaned_quotes(spark: SparkSession, source_dir: str, at: datetime | None = None,
                   extra: Sequence[str] = ()) -> DataFrame:
    return clean_crypto(_quotes(spark, source_dir), run_clock(spark, at), extra)


def clean_crypto_job(spark: SparkSession, source_dir: str, at: datetime | None = None,
                     target: str | None = None) -> DataFrame:
    """Clean every coin quote and write one crypto snapshot partition per ingestion
    day (replacing only those days); returns the snapshot read back."""
    cleaned = cleaned_quotes(spark, source_dir, at)
    target = target or work_dir(spark, "crypto")
    return write_snapshot(spark, cleaned, target, CLEAN_CRYPTO, "crypto", read_raw(spark, source_dir, "coin_quotes"))


# --- daily bars and returns --------------------------------------------------------

def ohlc(quotes: DataFrame, per: Sequence[str], time_col: str = "last_updated") -> DataFrame:
    """Open, high, low, close and quote count of ``price_usd`` per group.

    Open is the price at the earliest time (ties: smallest price), close at the
    latest (ties: largest). All four are map-side-combinable aggregates.
    """
    t, p = F.col(time_col), F.col("price_usd")
    return quotes.where(t.isNotNull()).groupBy(*per).agg(
        F.min(F.struct(t, p)).alias("_first"), F.max(F.struct(t, p)).alias("_last"),
        F.max(p).alias("high"), F.min(p).alias("low"), F.count(F.lit(1)).alias("quotes"),
    ).select(*per, F.col("_first.price_usd").alias("open"), "high", "low",
             F.col("_last.price_usd").alias("close"), "quotes")


def daily_ohlc(cleaned: DataFrame) -> DataFrame:
    return ohlc(cleaned, ["coin_id", "ingestion_date"])


def coin_daily_ohlc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily open, high, low and close price per coin from cleaned quotes."""
    return daily_ohlc(cleaned_quotes(spark, source_dir))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Log return of each coin's close against the previous calendar day's close,
    and the sample standard deviation of the returns of the trailing seven days
    (null with fewer than five)."""
    day = F.to_date("ingestion_date")
    prev = bars.select("coin_id", F.date_format(F.date_add(day, 1), "yyyy-MM-dd").alias("ingestion_date"),
                       F.col("close").alias("_prev_close"))
    ret = F.when((F.col("close") > 0) & (F.col("_prev_close") > 0),
                 F.log(F.col("close").cast("double") / F.col("_prev_close").cast("double")))
    with_ret = bars.join(prev, ["coin_id", "ingestion_date"], "left").select(
        "coin_id", "ingestion_date", ret.alias("ret"))
    w = (Window.partitionBy("coin_id").orderBy(F.unix_date(F.to_date("ingestion_date")))
         .rangeBetween(-6, 0))
    n = F.count("ret").over(w)
    return with_ret.withColumn("vol_7d", F.when(n >= 5, F.stddev_samp("ret").over(w)))


def coin_volatility_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily log returns per coin and their trailing seven-day volatility."""
    return daily_returns(daily_ohlc(cleaned_quotes(spark, source_dir)))


# --- per-day coin choice, top-k and ranks ---------------------------------------------

def day_coin_rows(cleaned: DataFrame) -> DataFrame:
    """One row per day and coin among quotes with a market cap: the latest
    ``last_updated`` (null oldest), ties by larger market cap, then larger price."""
    return latest_by_key(cleaned.where(F.col("market_cap").isNotNull()), ["ingestion_date", "coin_id"],
                         [F.col("last_updated"), F.col("market_cap"), F.col("price_usd")],
                         ["market_cap", "price_usd"])


def _by_cap() -> list[Column]:
    return [F.col("market_cap").desc(), F.col("coin_id").asc()]


def top_coins(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` largest coins by market cap, ties by coin id."""
    return (top_k(day_coin_rows(cleaned), ["ingestion_date"], _by_cap(), k, "rank_in_day")
            .select("ingestion_date", F.col("rank_in_day").cast("int"), "coin_id", "market_cap", "price_usd"))


def top_k_by_market_cap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's ten largest coins by market capitalisation."""
    return top_coins(cleaned_quotes(spark, source_dir))


def market_dominance(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Each day's market share of the ``k`` largest coins and of all others together."""
    rows = day_coin_rows(cleaned_quotes(spark, source_dir)).cache()
    totals = rows.groupBy("ingestion_date").agg(F.sum("market_cap").alias("_total"))
    top = top_k(rows, ["ingestion_date"], _by_cap(), k, "_r").select("ingestion_date", "coin_id", "market_cap")
    top_sum = top.groupBy("ingestion_date").agg(F.sum("market_cap").alias("_top"))
    other = totals.join(top_sum, "ingestion_date").select(
        "ingestion_date", F.lit("other").alias("coin_id"), (F.col("_total") - F.col("_top")).alias("market_cap"))
    both = top.unionByName(other).join(totals, "ingestion_date")
    return both.select("ingestion_date", "coin_id", "market_cap",
                       (F.col("market_cap").cast("double") / F.col("_total").cast("double")).alias("share"))


def coin_rank_changes(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """Each day's top-``k`` coins by market cap with their rank on the previous
    calendar day and the movement since."""
    rows = day_coin_rows(cleaned_quotes(spark, source_dir))
    w = Window.partitionBy("ingestion_date").orderBy(*_by_cap())
    ranked = rows.select("ingestion_date", "coin_id", F.row_number().over(w).cast("int").alias("day_rank")).cache()
    prev = ranked.select(
        F.date_format(F.date_add(F.to_date("ingestion_date"), 1), "yyyy-MM-dd").alias("ingestion_date"),
        "coin_id", F.col("day_rank").alias("prev_rank"))
    return (ranked.where(F.col("day_rank") <= k).join(prev, ["ingestion_date", "coin_id"], "left")
            .select("ingestion_date", "coin_id", "day_rank", "prev_rank",
                    (F.col("prev_rank") - F.col("day_rank")).alias("rank_change")))


def usual_top_coins(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Coins in the daily top ``k`` on at least half of the days that have a listing.

    At most ``2 * k`` coins can qualify (each listed day has ``k`` slots), so the
    result is always small enough to broadcast.
    """
    top = top_coins(cleaned, k).select("ingestion_date", "coin_id").cache()
    days = top.select("ingestion_date").distinct().count()
    per = top.groupBy("coin_id").agg(F.countDistinct("ingestion_date").alias("_n"))
    return per.where(F.col("_n") * 2 >= F.lit(days)).select("coin_id")


def coin_return_correlation(spark: SparkSession, source_dir: str, min_days: int = 10) -> DataFrame:
    """Pearson correlation of daily returns between every pair of usual top-ten coins
    with at least ``min_days`` common days."""
    cleaned = cleaned_quotes(spark, source_dir).cache()
    coins = F.broadcast(usual_top_coins(cleaned))
    rets = (daily_returns(daily_ohlc(cleaned.join(coins, "coin_id", "left_semi")))
            .where(F.col("ret").isNotNull()).select("coin_id", "ingestion_date", "ret"))
    a = rets.select(F.col("coin_id").alias("coin_a"), "ingestion_date", F.col("ret").alias("ra"))
    b = rets.select(F.col("coin_id").alias("coin_b"), "ingestion_date", F.col("ret").alias("rb"))
    pairs = a.join(b, "ingestion_date").where(F.col("coin_a") < F.col("coin_b"))
    return (pairs.groupBy("coin_a", "coin_b")
            .agg(F.count(F.lit(1)).alias("days"), F.corr("ra", "rb").alias("correlation"))
            .where(F.col("days") >= min_days))


def coin_price_spikes(spark: SparkSession, source_dir: str, threshold: float = 0.2) -> DataFrame:
    """Cleaned quotes more than ``threshold`` away from the coin's median price of
    the day (linear-interpolated median over all quotes, repeats included)."""
    from feedlake.operators.quantiles import exact_percentiles

    cleaned = cleaned_quotes(spark, source_dir)
    # Exact medians computed over range partitions, so a coin with a third of all
    # quotes is not one task's buffer.
    med = exact_percentiles(cleaned, ["coin_id", "ingestion_date"], "price_usd", [0.5],
                            ["median_price"]).drop("n")
    return (cleaned.join(med, ["coin_id", "ingestion_date"])
            .where((F.col("median_price") > 0)
                   & (F.abs(F.col("price_usd") / F.col("median_price") - 1) > threshold))
            .select("coin_id", "ingestion_date", "last_updated", "price_usd", "median_price"))


def coin_market_cap_consistency(spark: SparkSession, source_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Per day: quotes whose market cap can be checked against price times
    circulating supply, and how many differ by more than ``tolerance``."""
    c = cleaned_quotes(spark, source_dir)
    implied = F.col("price_usd").cast("double") * F.col("circulating_supply").cast("double")
    ok = (c.where(F.col("market_cap").isNotNull() & F.col("price_usd").isNotNull()
                  & F.col("circulating_supply").isNotNull() & (implied > 0)))
    ratio = F.col("market_cap").cast("double") / implied
    return ok.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(F.abs(ratio - 1) > tolerance, 1)).alias("inconsistent"))


def stale_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: raw quotes, quotes with an unreadable update time, quotes updated more
    than an hour before the fetch, and quotes that landed on a later UTC day."""
    q = _quotes(spark, source_dir)
    lu = parse_instant(F.col("last_updated"))
    stale = lu < F.col("fetched_at") - F.expr("INTERVAL 1 HOUR")
    late = utc_date(F.col("landed_at")) > F.to_date("ingestion_date")
    return q.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("quotes"), F.count(F.when(lu.isNull(), 1)).alias("unparseable"),
        F.count(F.when(stale, 1)).alias("stale"), F.count(F.when(late, 1)).alias("late"))


# --- current state and history -----------------------------------------------------

_CURRENT_COLS = ["symbol", "name", "price_usd", "market_cap", "rank", "last_updated", "fetched_at"]


def current_coins(cleaned_with_fetch: DataFrame) -> DataFrame:
    """One current row per coin: latest ``fetched_at``, then later ``last_updated``
    (null oldest), then larger price."""
    return latest_by_key(cleaned_with_fetch, ["coin_id"],
                         [F.col("fetched_at"), F.col("last_updated"), F.col("price_usd")], _CURRENT_COLS)


def merge_coins(quotes: DataFrame, target: str, buckets: int = 16) -> DataFrame:
    """Upsert cleaned quotes with their ``fetched_at`` into the current-coins table at ``target``; returns it."""
    rows = quotes.select("coin_id", *_CURRENT_COLS)
    return merge_latest(rows, target, ["coin_id"], ["fetched_at", "last_updated", "price_usd"], key_bucket(["coin_id"], buckets))


def coin_latest_snapshot(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Upsert cleaned quotes into a current-coins table keyed by coin id; returns it."""
    return merge_coins(cleaned_quotes(spark, source_dir, extra=["fetched_at"]), target or work_dir(spark, "current_coins"))


def merge_coin_names(quotes: DataFrame, target: str) -> DataFrame:
    """Merge cleaned quotes with their ``fetched_at`` into the name history at ``target``; returns all versions."""
    rows = quotes.select("coin_id", "symbol", "name", "fetched_at")
    return merge_history(rows, target, ["coin_id"], "fetched_at", ["symbol", "name"], utc_hour_floor(F.col("fetched_at")),
                         utc_date(F.col("fetched_at")).cast("string"))


def coin_symbol_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge versions of each coin's symbol and name into a history table, closing
    the open version when either changes; returns the table."""
    return merge_coin_names(cleaned_quotes(spark, source_dir, extra=["fetched_at"]), target or work_dir(spark, "coin_symbol_history"))


def coin_hourly_asof(spark: SparkSession, source_dir: str, start: str = "2026-03-01 00:00:00",
                     end: str = "2026-04-29 23:00:00") -> DataFrame:
    """Usual top-ten coins on an hourly UTC grid from ``start`` to ``end`` (UTC
    text), each hour carrying the last known cleaned price forward (null before the
    first quote)."""
    from feedlake.functions.casts import utc_hour_ceil, utc_text_instant

    cleaned = cleaned_quotes(spark, source_dir).cache()
    coins = F.broadcast(usual_top_coins(cleaned))
    q = cleaned.join(coins, "coin_id", "left_semi").where(F.col("last_updated").isNotNull())
    first, last_hour = utc_text_instant(start), utc_text_instant(end)
    # Each quote is current from the first grid hour at or after its update time;
    # quotes older than the grid start count for the start hour.
    bucket = F.greatest(utc_hour_ceil(F.col("last_updated")), first)
    per_hour = latest_by_key(q.withColumn("hour", bucket), ["coin_id", "hour"],
                             [F.col("last_updated"), F.col("price_usd")], ["price_usd", "last_updated"])
    grid = coins.select("coin_id", F.explode(F.sequence(first, last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = grid.join(per_hour, ["coin_id", "hour"], "left")
    w = Window.partitionBy("coin_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("last_updated").isNotNull(), F.struct("last_updated", "price_usd")), True).over(w)
    return filled.select("coin_id", "hour", latest["price_usd"].alias("price_usd"),
                         latest["last_updated"].alias("as_of"))


def approx_price_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 1000) -> DataFrame:
    """Each coin's daily median and 95th percentile price within a rank error of
    ``1 / accuracy`` of the day's quotes, from a fixed-size summary per group."""
    q = F.percentile_approx(F.col("price_usd").cast("double"), [0.5, 0.95], accuracy)
    return (cleaned_quotes(spark, source_dir).groupBy("coin_id", "ingestion_date")
            .agg(F.count(F.lit(1)).alias("quotes"), q.alias("_q"))
            .select("coin_id", "ingestion_date", "quotes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))
